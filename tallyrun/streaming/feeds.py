"""File sources for streaming jobs, with bounded micro-batch sizes."""

from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyrun import schemas
from tallyrun.operators.batches import REPLAY_BATCHES
from tallyrun.session import (
    TARGET_TASK_BYTES,
    choose_partition_count,
    get_shuffle_partitions,
    clone_session,
)
from tallyrun.sources import files
from tallyrun.sources.formats import get_format_options, write_once
from tallyrun.sources.tables import read_table, table_path

DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream with the schema of ``table``.

    Each micro-batch contains one or more whole files. Set at most one of the two batch limits.
    """
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    options = get_format_options(file_format) | {
        name: limit for name, limit in limits.items() if limit
    }
    return spark.readStream.load(folder, file_format, schemas.TABLES[table], **options)


def read_table_streams(
    spark: SparkSession, data_dir: str, folder: str, *tables: str
) -> list[DataFrame]:
    """Stream tables from ``data_dir`` for the job in ``folder``, using the RocksDB state store.

    A backlog is split into micro-batches of at most ``TARGET_TASK_BYTES`` per shuffle partition,
    so an interruption loses little work. Files added later are picked up by the next run.
    """
    session = clone_session(spark, DISK_STATE_SETTINGS)

    def read_stream(table: str) -> DataFrame:
        source_folder = _ensure_table_folder(
            session, data_dir, table, f"{folder}/arrivals/{table}"
        )
        batch_bytes = _compute_batch_bytes(
            session, files.get_size_bytes(session, source_folder)
        )
        return read_file_stream(
            session, source_folder, table, bytes_per_batch=batch_bytes
        )

    return list(map(read_stream, tables))


def build_sized_session(
    spark: SparkSession, data_dir: str, *tables: str
) -> SparkSession:
    """Return a session whose state partition count is sized for the given tables.

    The count is fixed once a stream is checkpointed, so use this only for jobs that never resume.
    """
    input_bytes = sum(
        files.get_size_bytes(spark, table_path(data_dir, table)) for table in tables
    )
    num_partitions = choose_partition_count(spark, input_bytes)
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _compute_batch_bytes(spark: SparkSession, table_bytes: int) -> int:
    max_batch_bytes = get_shuffle_partitions(spark) * TARGET_TASK_BYTES
    return max(1, min(ceil(table_bytes / REPLAY_BATCHES), max_batch_bytes))


def _ensure_table_folder(
    spark: SparkSession, data_dir: str, table: str, staging_folder: str
) -> str:
    """Return a table's folder. A single file is split into batch-sized files once, then reused."""
    path = table_path(data_dir, table)

    def build_writer() -> DataFrameWriter:
        df = read_table(spark, data_dir, table)
        table_bytes = files.get_size_bytes(spark, path)
        rows_per_batch = ceil(
            df.count() * _compute_batch_bytes(spark, table_bytes) / table_bytes
        )
        return df.write.option("maxRecordsPerFile", rows_per_batch)

    return (
        path
        if files.is_folder(spark, path)
        else write_once(spark, staging_folder, build_writer)
    )
