"""Streaming enrichment and progress tracking for uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrun.functions.money import price_bucket
from tallyrun.sales import rows
from tallyrun.schemas import BOOLEAN, DOUBLE, LONG, STRING, make_struct_type
from tallyrun.streaming.live_table import LiveTable
from tallyrun.uploads.lines import (
    OK,
    PARSED_LINE_SCHEMA,
    is_data_line,
    parse_priced_lines,
    get_quarantined_lines,
    rejected_text,
)


class LiveEnrichedLines(LiveTable):
    """Uploaded lines, parsed, cleaned, filtered and enriched, with a quarantine for invalid ones.

    Both are ``status`` partitions of one table, so a batch is parsed once and committed once.
    """

    inputs = ("upload_lines",)
    schema = StructType(
        [
            *PARSED_LINE_SCHEMA,
            *make_struct_type(
                revenue=DOUBLE, price_bucket=STRING, vertical=STRING, tier=STRING
            ),
        ]
    )
    partition_by = ("status",)

    def __init__(self, spark: SparkSession, folder: str, category_meta: DataFrame):
        super().__init__(spark, folder)
        self._category_meta = category_meta

    def track(self, lines: DataFrame) -> DataFrame:
        should_keep = (F.col("status") != OK) | (
            rows.is_complete() & rows.is_discounted()
        )
        filtered_lines = (
            parse_priced_lines(lines)
            .filter(should_keep)
            .withColumn("line_text", rejected_text())
        )
        derived_columns = {
            "revenue": F.col("written.revenue"),
            "price_bucket": price_bucket(),
        }
        return rows.enrich(
            filtered_lines.withColumns(derived_columns), self._category_meta
        )

    def read(self) -> DataFrame:
        """Return the enriched transactions committed so far."""
        return (
            self.table.read().filter(F.col("status") == OK).drop("status", "line_text")
        )

    def quarantine(self) -> DataFrame:
        """Return the data lines quarantined so far, with their raw text and rejection reason."""
        return get_quarantined_lines(self.table.read())


class LiveUploadProgress(LiveTable):
    """Progress per upload, computed from the upload metadata and line streams.

    The streams are unioned and aggregated instead of joined. This keeps one state row per upload
    rather than one per line, and lets either side arrive arbitrarily late.
    """

    inputs = ("uploads", "upload_lines")
    schema = make_struct_type(
        upload_id=LONG,
        announced=BOOLEAN,
        declared_rows=LONG,
        loaded_rows=LONG,
        last_line_no=LONG,
        loaded_bytes=LONG,
        is_whole=BOOLEAN,
    )
    key = ("upload_id",)

    def track(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        line_bytes = F.coalesce(F.octet_length("line_text") + 1, F.lit(0))
        return (
            uploads.unionByName(lines, allowMissingColumns=True)
            .groupBy("upload_id")
            .agg(
                F.bool_or(F.col("target_path").isNotNull()).alias("announced"),
                F.max("declared_rows").alias("declared_rows"),
                F.count_if(is_data_line()).alias("loaded_rows"),
                F.max("line_no").alias("last_line_no"),
                F.sum(line_bytes).alias("loaded_bytes"),
            )
            .withColumn(
                "is_whole", F.col("declared_rows").eqNullSafe(F.col("loaded_rows"))
            )
        )
