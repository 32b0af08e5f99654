"""Stream sources, sinks and exactly-once batch logs.

Every streaming job keeps its progress in a checkpoint folder under its
output folder, so a stopped job resumes where it left off.  State (seen
keys, running aggregates) lives in Spark's state store.  Sinks are one of:

* a Parquet file sink (``append``), exactly-once through its metadata log;
* a *batch log*: ``foreachBatch`` writes each attempt at a micro-batch to a
  new folder ``<out>/<name>/batch_id=N/attempt=A``, then records ``(N, A)``
  in ``<out>/_commits``.  Readers take one committed attempt per batch,
  so a batch replayed after a stop is never doubled, a half-written
  attempt is never seen, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from cellar.sources.tables import table_path

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Input of one micro-batch, so that a backlog is worked off in steps.
MAX_BATCH_BYTES = 64 * 1024**3


def use_disk_state(spark: SparkSession) -> None:
    """Keep unbounded streaming state in RocksDB (on local disk, backed up
    to the checkpoint) unless the session already chose a provider."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: StructType | None = None, whole: bool = False) -> DataFrame:
    """A Parquet stream over one file or a folder of files, in file order.

    A single file is streamed from its folder with a name filter; new files
    dropped into a folder arrive as new micro-batches.  With ``whole``, all
    files that are there at the start come in the first micro-batch.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if path.endswith(".parquet") and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), max_files_per_trigger)


def checkpoint_of(out: str) -> str:
    return f"{out.rstrip('/')}/_checkpoint"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_file_sink(df: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once.  With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running."""
    writer = (df.writeStream.format("parquet").outputMode("append")
                .option("path", f"{out.rstrip('/')}/data")
                .option("checkpointLocation", checkpoint_of(out)))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_file_sink(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/data")


# Batch logs --------------------------------------------------------------------

COMMIT_SCHEMA = "committed long, committed_attempt string, batch_id long, attempt string"


def new_attempt() -> str:
    """A fresh id for one attempt at writing a batch."""
    return uuid.uuid4().hex


def write_batch(df: DataFrame, out: str, name: str, batch_id: int, attempt: str) -> None:
    """Write one attempt of a batch to its own new folder (never over another)."""
    df.write.mode("error").parquet(
        f"{out.rstrip('/')}/{name}/batch_id={batch_id}/attempt={attempt}")


def commit_batch(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    """Record that every log of this attempt of ``batch_id`` is complete."""
    spark.createDataFrame([(batch_id, attempt)], "committed long, committed_attempt string") \
        .write.mode("error").parquet(
            f"{out.rstrip('/')}/_commits/batch_id={batch_id}/attempt={attempt}")


def committed_attempts(spark: SparkSession, out: str) -> DataFrame | None:
    """One committed (batch_id, attempt) per batch, or None before the first commit."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{out.rstrip('/')}/_commits")
    except AnalysisException:
        return None
    return (commits.groupBy("committed").agg(F.max("committed_attempt").alias("attempt"))
                   .select(F.col("committed").alias("batch_id"), "attempt"))


def last_commit(spark: SparkSession, out: str) -> int:
    commits = committed_attempts(spark, out)
    row = commits.agg(F.max("batch_id").alias("m")).first() if commits is not None else None
    return -1 if row is None or row["m"] is None else int(row["m"])


def read_log(spark: SparkSession, out: str, name: str, schema: str,
             last_batch: int | None = None) -> DataFrame:
    """Committed rows of a batch log (with their ``batch_id``).

    Rows of attempts that never committed (a batch cut short and then
    replayed) are left out.  With ``last_batch``, so are later batches.
    """
    full = StructType.fromDDL(schema).add("batch_id", "long").add("attempt", "string")
    empty = spark.createDataFrame([], full).drop("attempt")
    commits = committed_attempts(spark, out)
    if commits is None:
        return empty
    if last_batch is not None:
        commits = commits.where(F.col("batch_id") <= last_batch)
    try:
        df = spark.read.schema(full).parquet(f"{out.rstrip('/')}/{name}")
    except AnalysisException:
        return empty
    return df.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def start_batch_log(df: DataFrame, out: str, handler, output_mode: str = "append",
                    available_now: bool = True) -> StreamingQuery:
    """Run ``handler(batch_df, emit)`` per micro-batch, then commit it.

    ``emit(frame, name)`` writes a frame to log ``name`` for this attempt.
    """
    spark = df.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        # A stop between this log's commit and the stream's own replays the
        # batch.  Its rows are already here, but its state is yet to be stored.
        if batch_id <= last_commit(spark, out):
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = new_attempt()
        # The handler may read the batch more than once; keep one copy so
        # the source and any state are read once per batch.
        batch = batch.persist()
        try:
            handler(batch, lambda frame, name: write_batch(frame, out, name, batch_id, attempt))
        finally:
            batch.unpersist()
        commit_batch(spark, out, batch_id, attempt)

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(each)
                .option("checkpointLocation", checkpoint_of(out)))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def latest_per_group(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest logged row of every group (by batch id).

    Used for running aggregates written in update mode, where each batch
    logs the new totals of the groups it changed.
    """
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *value_cols)).alias("_n")
    return log.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_n.{c}").alias(c) for c in value_cols])
