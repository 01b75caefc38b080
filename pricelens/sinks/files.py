"""Writing a DataFrame as one named file through the Hadoop file system API.

Spark writes a folder of part files; exports that users open directly want a single
file. Tasks write the parts side by side into a fresh folder made by this run. The file
system then joins them in order, the result gets the wanted name, and the folder is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _joining_fs(fs, path):
    """The file system that can join files at ``path``, or None. On a local disk it is the one without checksums."""
    if fs.getUri().getScheme() == "file":
        return fs.getRawFileSystem()
    return fs if fs.hasPathCapability(path, "fs.capability.paths.concat") else None


def _part_order(path) -> tuple[int, str]:
    return int(path.getName().split("-")[1]), path.getName()


def write_single_file(df: DataFrame, target: str, fmt: str, **options) -> str:
    """Write ``df`` (already in its final order) as exactly one file at ``target``.

    HDFS joins files without copying them. A store that cannot join files, as most object stores, has one task
    write them all.
    """
    spark = df.sparkSession
    fs, target_path = _fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    _, staging_path = _fs(spark, staging)
    joining = _joining_fs(fs, target_path)
    header = fmt == "csv" and options.get("header") == "true" and joining is not None
    if header:
        options["header"] = "false"
    (df if joining else df.coalesce(1)).write.format(fmt).options(**options).mode("errorifexists").save(staging)
    parts = sorted((s.getPath() for s in fs.listStatus(staging_path)
                    if s.getPath().getName().startswith("part-") and s.getLen() > 0), key=_part_order)
    path_type = spark._jvm.org.apache.hadoop.fs.Path
    whole = path_type(staging_path, "whole")
    if header:
        first = path_type(staging_path, "header")
        out = joining.create(first)
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        out.close()
        parts.insert(0, first)
    if len(parts) == 1:
        whole = parts[0]
    else:
        (joining or fs).create(whole).close()
        if parts:
            listed = spark.sparkContext._gateway.new_array(path_type, len(parts))
            for i, part in enumerate(parts):
                listed[i] = part
            joining.concat(whole, listed)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(whole, target_path):
        raise RuntimeError(f"could not move {whole} to {target}")
    fs.delete(staging_path, True)
    return target


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file (a written document) back as a string."""
    return "\n".join(r.value for r in spark.read.text(path).collect())
