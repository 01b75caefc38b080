"""Small tables kept as numbered, immutable snapshots under one folder.

Each write makes a new folder ``v=<number>`` holding a complete copy of the table; a
snapshot counts once Spark has committed it (its ``_SUCCESS`` marker exists). Readers
take the highest committed number. Writing the same number again (a retried run or a
replayed micro-batch) replaces that snapshot with identical content, so a retry never
applies a change twice, and nothing is ever deleted.

Meant for per-hospital state (ledger, artifact history, layout snapshots, manifests):
thousands to millions of rows, rewritten whole at each version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed snapshots under ``root``, ascending (empty when none)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed snapshot number, optionally only those below ``before``."""
    vs = [v for v in committed_versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, version: int, schema: str | None = None) -> DataFrame:
    """A snapshot; one that may have no rows and is partitioned needs its schema (a DDL string)."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    v = latest_version(spark, root, before)
    return None if v is None else read_version(spark, root, v, schema)


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as snapshot ``version`` and return the committed copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = version_path(root, version)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def next_version(spark: SparkSession, root: str) -> int:
    v = latest_version(spark, root)
    return 1 if v is None else v + 1
