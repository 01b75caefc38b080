"""Structured Streaming jobs that keep landing-zone state current as files and log rows arrive.

Each job reads one table as a stream of Parquet files (any split into files and
batches), handles every micro-batch with ``foreachBatch`` and keeps its result in a
table folder. Progress is checkpointed by Spark; a micro-batch replayed after a restart
has the same batch id and overwrites exactly what it wrote before, so no row is applied
twice:

- ``stream_artifact_catalog`` appends each batch's files, hashed once, as the folder
  ``batch=<id>`` of the catalogue; files already catalogued are not hashed again.
- ``stream_artifact_history`` upserts each batch's downloads into the artifact history,
  written as snapshot ``<id>``; the upsert keeps the later download per key, so the
  final history does not depend on arrival order, late rows or repeats.
- ``stream_rate_refresh`` records each batch's files as landed and refreshes the
  hospitals they belong to, re-extracting only those whose selected file or versions
  changed (see ``pricelens.plans.refresh``).

``run_stream`` drains everything available (``availableNow``) and stops; the same
functions serve a long-running query with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import artifacts as art
from pricelens.plans import refresh as rfp
from pricelens.schemas import CANONICAL_COLUMNS, CANONICAL_DDL
from pricelens.session import new_output_dir
from pricelens.sinks import snapshots
from pricelens.sources import landed
from pricelens.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of files) read as a stream with its own schema."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # A file source watches a folder: watch the file's folder for that one name.
        reader = reader.option("pathGlobFilter", path.getName())
        source = str(path.getParent())
    return reader.parquet(source)


def run_stream(stream: DataFrame, handler, checkpoint_dir: str, name: str) -> None:
    """Process everything available through ``handler(batch, batch_id)`` and stop."""
    q = (stream.writeStream.queryName(name).foreachBatch(handler)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Committed batch folders of an appended table (those below ``before``)."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return None
    paths = []
    for st in fs.listStatus(fs_path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            if before is None or int(name[len("batch="):]) < before:
                paths.append(str(st.getPath()))
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths)


# ---------------------------------------------------------------- catalogue

def stream_artifact_catalog(spark: SparkSession, folder: str, table_dir: str | None = None,
                            checkpoint_dir: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Catalogue landed files as their rows arrive on the ``mrf_files`` stream.

    ``source`` is where the stream reads file rows (default: the folder's table); the
    lines of a file are read from the folder's ``mrf_lines`` when its row arrives.
    Returns the catalogue, one row per file.
    """
    base = table_dir or new_output_dir(spark, "artifact_catalog")
    data_root, ckpt = os.path.join(base, "catalog"), checkpoint_dir or os.path.join(base, "_checkpoint")
    lines = read_table(spark, folder, "mrf_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.dropDuplicates(["file_id"])
        done = _read_batches(spark, data_root, before=batch_id)
        if done is not None:
            files = files.join(done.select("file_id"), "file_id", "left_anti")
        keys = files.select("file_id", "hospital_key")
        cat = landed.catalog_artifacts(files, lines.join(keys, ["file_id", "hospital_key"], "left_semi"))
        cat.write.mode("overwrite").parquet(_batch_folder(data_root, batch_id))

    run_stream(table_stream(spark, source or table_path(folder, "mrf_files"), max_files_per_trigger), handle, ckpt,
               f"artifact_catalog_{os.path.basename(base)}")
    out = _read_batches(spark, data_root)
    if out is None:
        return landed.catalog_artifacts(read_table(spark, folder, "mrf_files").limit(0), lines.limit(0))
    return out.drop("batch")


# ---------------------------------------------------------------- artifact history

def stream_artifact_history(spark: SparkSession, folder: str, history_dir: str | None = None,
                            checkpoint_dir: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert download log rows into the artifact history as they arrive on the ``fetch_log``
    stream; returns the history after everything available has been applied."""
    base = history_dir or new_output_dir(spark, "artifact_history_stream")
    root, ckpt = os.path.join(base, "history"), checkpoint_dir or os.path.join(base, "_checkpoint")
    files, lines = read_table(spark, folder, "mrf_files"), read_table(spark, folder, "mrf_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = snapshots.read_latest(spark, root, before=batch_id)
        ok = batch.where(F.col("http_status") == 200)
        paths = ok.select("local_path").distinct()
        known = None
        if previous is not None:
            # A path already in the history keeps its hash; only new paths are hashed.
            known = previous.select("local_path", "content_sha256").join(paths, "local_path", "left_semi")
            paths = paths.join(known.select("local_path"), "local_path", "left_anti")
        hashes = rfp.hashes_of_paths(spark, files, lines, paths)
        if known is not None:
            known_files = files.select(F.col("file_path").alias("local_path"), "file_name").join(
                known.dropDuplicates(["local_path"]), "local_path")
            hashes = hashes.unionByName(known_files.withColumnRenamed("local_path", "file_path"))
        merged = art.merge_history(previous, art.landed_downloads(batch, hashes))
        snapshots.write_version(merged, root, batch_id)

    run_stream(table_stream(spark, source or table_path(folder, "fetch_log"), max_files_per_trigger), handle, ckpt,
               f"artifact_history_{os.path.basename(base)}")
    latest = snapshots.read_latest(spark, root)
    if latest is None:
        return spark.createDataFrame([], art.published(art.build_history(
            art.landed_downloads(read_table(spark, folder, "fetch_log").limit(0),
                                 spark.createDataFrame([], "file_path string, file_name string, "
                                                           "content_sha256 string")))).schema)
    return art.published(latest)


# ---------------------------------------------------------------- rate refresh

def stream_rate_refresh(spark: SparkSession, folder: str, state_dir: str | None = None,
                        checkpoint_dir: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the benchmarked rate table current as file rows arrive on the ``mrf_files`` stream.

    Each batch's file rows are appended to the landed-files table; the hospitals they
    belong to are then refreshed against everything landed so far. Returns the rate
    table after everything available has been processed.
    """
    base = state_dir or new_output_dir(spark, "rate_state")
    landed_root, ckpt = os.path.join(base, "landed_files"), checkpoint_dir or os.path.join(base, "_checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["file_id"]).write.mode("overwrite").parquet(_batch_folder(landed_root, batch_id))
        seen = _read_batches(spark, landed_root, before=batch_id + 1).drop("batch")
        touched = batch.select("hospital_key").distinct()
        version = batch_id + 1
        rfp.refresh_hospitals(spark, folder, base, files=seen, hospitals=touched, version=version)

    run_stream(table_stream(spark, source or table_path(folder, "mrf_files"), max_files_per_trigger), handle, ckpt,
               f"rate_refresh_{os.path.basename(base)}")
    return rfp.current_rates(spark, base)
