"""Shared sources, writers and execution helpers for the streaming jobs.

Every job returns a `DataStreamWriter` with its checkpoint location already set. Start it with any trigger to
run it continuously, or pass it to `run_available_now`. A restarted job resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bidsift.sources.storage import exists

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    staging_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, as in a backfill.

    A table with at least `n_batches` files is read in place. Otherwise it is repartitioned and written to
    `staging_dir` first. The staged copy is written only once, so that a restart sees the same files.
    """
    df = spark.read.schema(schema).parquet(table_path)
    n_files = len(df.inputFiles())
    if n_files >= n_batches:
        return read_parquet_stream(spark, table_path, schema, n_files // n_batches)

    files_per_batch = max(1, spark.sparkContext.defaultParallelism // 2)
    if not exists(spark, f"{staging_dir}/_SUCCESS"):
        df.repartition(n_batches * files_per_batch).write.mode("overwrite").parquet(
            staging_dir
        )
    return read_parquet_stream(spark, staging_dir, schema, files_per_batch)


def checkpoint_location(path: str) -> str:
    """Return the checkpoint location under a job's base path."""
    return f"{path}/checkpoint"


def build_batch_writer(
    stream_df: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its ID. The callback must be idempotent."""
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_location(path)
    ).foreachBatch(process_batch)


def build_stateful_writer(
    stream_df: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer for a stateful stream whose state never expires.

    Defaults the session to the RocksDB state store with changelog checkpointing, without overriding explicit
    settings. State then need not fit in memory, and each micro-batch checkpoints only its changes.
    """
    conf = stream_df.sparkSession.conf
    for key, default in _ROCKSDB_STATE_CONF.items():
        conf.set(key, conf.get(key, default))
    return build_batch_writer(stream_df, path, process_batch).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
