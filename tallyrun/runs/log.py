"""The central run log: a persistent table with the latest entry for each label."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.operators.batches import compute_batch_end_ids
from tallyrun.operators.newest import get_latest_per_key
from tallyrun.runs.selection import ENTRY_RECENCY_COLUMNS, get_latest_runs
from tallyrun.schemas import RUN_ENTRY_SCHEMA
from tallyrun.sources.versioned import VersionedTable
from tallyrun.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Error message substrings that indicate a corrupt or missing file when reading its raw bytes.
_CORRUPT_OR_MISSING_ERRORS = ("ChecksumException", "PATH_NOT_FOUND", "FILE_NOT_EXIST")


class RunLog:
    """The run log stored under ``folder``. Missing or corrupt batches are treated as empty.

    The latest entry for a label takes precedence regardless of write order. Upserts therefore do
    not need to read the log and are idempotent, so replaying entries after a restart is safe.

    Opening the log scans it once in full. Corrupt batches are dropped from the table without
    deleting their files, and valid batches are retained. Unreachable storage raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, folder, RUN_ENTRY_SCHEMA, ["experiment"], ENTRY_RECENCY_COLUMNS
        )
        batch_paths = self._table.folders()
        if batch_paths and _get_read_error(spark, batch_paths, "parquet"):
            unreadable_paths = [
                path for path in batch_paths if _is_corrupt_or_missing(spark, path)
            ]
            logger.warning(
                "Setting aside the unreadable batches of a run log: %s",
                unreadable_paths,
            )
            self._table.replace(self._table.read(skipping=unreadable_paths))

    def entries(self) -> DataFrame:
        """Return the stored entries, one per label. Those imported from files have no ``entry_id``."""
        return self._table.read()

    def upsert(self, entries_df: DataFrame, n_batches: int = 1) -> None:
        """Upsert entries in ``entry_id`` order, committing after each batch."""
        pending_df = entries_df
        for end_id in compute_batch_end_ids(entries_df, "entry_id", n_batches):
            self._table.apply(
                get_latest_runs(pending_df.filter(F.col("entry_id") <= end_id))
            )
            pending_df = entries_df.filter(F.col("entry_id") > end_id)

    def merge(self, file_entries_df: DataFrame) -> DataFrame:
        """Upsert entries from results files, updating a stored entry only with a strictly newer one.

        Returns the merged log with the ``action`` taken for each label and the source ``file_id``
        of each inserted or updated entry. Entries without a label or timestamp are skipped.
        """
        source_df = get_latest_per_key(
            file_entries_df.dropna(subset=["experiment", "saved_at"]),
            ["experiment"],
            ["saved_at", "file_id", "entry_no"],
        ).withColumn("entry_id", F.lit(None))
        target_df = self.entries().withColumn("file_id", F.lit(None))
        entry_struct = F.struct(
            *(name for name in target_df.columns if name != "experiment")
        )
        old, new = F.col("old"), F.col("new")
        action = (
            F.when(old.isNull(), "inserted")
            .when(new["saved_at"] > old["saved_at"], "updated")
            .otherwise("kept")
        )
        merged_df = materialize(
            target_df.select("experiment", entry_struct.alias("old"))
            .join(
                source_df.select("experiment", entry_struct.alias("new")),
                "experiment",
                "full",
            )
            .withColumns(
                {
                    "action": action,
                    "winner": F.when(action == "kept", old).otherwise(new),
                }
            )
            .select("experiment", "action", "winner.*"),
            "merged-log",
        )
        self._table.apply(merged_df.filter(F.col("action") != "kept"))
        return merged_df


def _is_corrupt_or_missing(spark: SparkSession, batch_path: str) -> bool:
    """Return whether a batch is missing, fails its checksum or cannot be decoded as Parquet."""
    error = _get_read_error(spark, [batch_path], "text")
    if error and not any(marker in str(error) for marker in _CORRUPT_OR_MISSING_ERRORS):
        raise error
    return bool(error or _get_read_error(spark, [batch_path], "parquet"))


def _get_read_error(
    spark: SparkSession, batch_paths: list[str], file_format: str
) -> Exception | None:
    schema = RUN_ENTRY_SCHEMA if file_format == "parquet" else None
    try:
        spark.read.load(batch_paths, file_format, schema).write.save(
            format="noop", mode="append"
        )
    except (Py4JJavaError, PySparkException) as error:
        return error
    return None
