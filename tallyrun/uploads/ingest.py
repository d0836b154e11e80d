"""Ingest uploaded lines into a typed table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.schemas import TRANSACTION_COLUMNS
from tallyrun.sources.versioned import VersionedTable
from tallyrun.uploads.lines import (
    LINE_KEY,
    OK,
    PARSED_LINE_SCHEMA,
    parse_lines,
    get_quarantined_lines,
    rejected_text,
)


class IngestedLines:
    """Typed transactions and quarantined lines stored under ``folder``.

    Both are stored in one table partitioned by ``status``, so a load parses each line once and
    commits both atomically. Partition pruning lets either be read without scanning the other.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, folder, PARSED_LINE_SCHEMA, partition_by=["status"]
        )

    def load(self, lines: DataFrame) -> None:
        """Parse and store the data lines that have not been ingested yet."""
        parsed = parse_lines(self._not_stored(lines))
        self._table.apply(parsed.withColumn("line_text", rejected_text()))

    def transactions(self) -> DataFrame:
        """Return successfully parsed lines as typed rows."""
        valid_lines = self._table.read().filter(F.col("status") == OK)
        return valid_lines.select(*LINE_KEY, *TRANSACTION_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return malformed lines with their raw text and error status."""
        return get_quarantined_lines(self._table.read())

    def outcomes(self) -> DataFrame:
        """Return every ingested line with its status and, if valid, its parsed values."""
        return self._table.read().drop("line_text")

    def _not_stored(self, lines: DataFrame) -> DataFrame:
        if self._table.last_version() < 0:
            return lines
        # Ids increase in arrival order, so a range filter lets the scan skip most earlier loads.
        id_range = lines.agg(F.min("upload_id"), F.max("upload_id")).first()
        existing = self._table.read().filter(F.col("upload_id").between(*id_range))
        return lines.join(existing, list(LINE_KEY), "anti")
