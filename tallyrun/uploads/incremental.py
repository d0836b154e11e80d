"""Incremental revenue report over the latest upload of each path.

A ledger table stores per-market aggregates for the latest upload of each path. Each batch parses
only its own lines and reads the ledger once to insert its uploads and delete the ones they
supersede. Lines from earlier batches are never reread.

The ledger is committed first, along with the last upload id of the batch. Its changes are then
applied to the report one version at a time. If the job fails between the two commits, the report
catches up on restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.functions.money import CENTS_SUM_TYPE, to_amount
from tallyrun.operators.batches import compute_batch_end_ids
from tallyrun.sales.report import MARKET_KEY
from tallyrun.sales.rows import complete_rows, enrich, is_discounted
from tallyrun.schemas import DOUBLE, LONG, STRING, TIMESTAMP, make_struct_type
from tallyrun.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from tallyrun.sources.workspace import materialize, scratch_scope
from tallyrun.uploads.lines import parse_priced_lines
from tallyrun.uploads.publish import UPLOAD_RECENCY_COLUMNS

_UPLOAD_FIELDS = {"target_path": STRING, "upload_id": LONG, "uploaded_at": TIMESTAMP}
# Lines whose cents overflow the decimal type are counted per revenue value so they can be retracted.
_GROUP_KEY_FIELDS = {"category": STRING, "region": STRING, "vast_revenue": DOUBLE}
_SUM_FIELDS = {"tx_count": LONG, "revenue_cents": CENTS_SUM_TYPE}


class IncrementalRevenueReport:
    """Revenue report stored under ``folder``. Uploads must arrive in id order, with their lines."""

    def __init__(self, spark: SparkSession, folder: str):
        ledger_schema = make_struct_type(
            **_UPLOAD_FIELDS, **_GROUP_KEY_FIELDS, **_SUM_FIELDS
        )
        self._ledger = VersionedTable(
            spark,
            f"{folder}/ledger",
            ledger_schema,
            [*_UPLOAD_FIELDS, *_GROUP_KEY_FIELDS],
        )
        self._totals = VersionedTable(
            spark,
            f"{folder}/report",
            make_struct_type(**_GROUP_KEY_FIELDS, **_SUM_FIELDS),
        )

    def merge(self, uploads: DataFrame, lines: DataFrame, n_batches: int = 1) -> None:
        """Merge uploads after the last merged id, committing the report after each batch."""
        self._catch_up()
        for batch_end_id in compute_batch_end_ids(
            self._not_merged(uploads), "upload_id", n_batches
        ):
            in_batch = F.col("upload_id") <= batch_end_id
            batch_inputs = (
                self._not_merged(df).filter(in_batch) for df in (uploads, lines)
            )
            with scratch_scope(uploads.sparkSession):
                self._ledger.apply(
                    self._ledger_changes(*batch_inputs), note=str(batch_end_id)
                )
            self._catch_up()

    def report(self, category_meta: DataFrame) -> DataFrame:
        """Return transaction count and revenue per market for the latest upload of each path."""
        overflow_revenue = F.coalesce(
            F.sum(F.col("vast_revenue") * F.col("tx_count")), F.lit(0.0)
        )
        market_totals = (
            self._totals.read()
            .groupBy(*MARKET_KEY)
            .agg(
                F.sum("tx_count").alias("tx_count"),
                (to_amount(F.sum("revenue_cents")) + overflow_revenue).alias(
                    "total_revenue"
                ),
            )
        )
        return enrich(market_totals, category_meta).select(
            *MARKET_KEY, "tier", "tx_count", "total_revenue"
        )

    def _not_merged(self, df: DataFrame) -> DataFrame:
        last_merged_id = self._ledger.last_note()
        return (
            df
            if last_merged_id is None
            else df.filter(F.col("upload_id") > int(last_merged_id))
        )

    def _ledger_changes(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        """Return aggregates for uploads that become the latest for their path, plus tombstones
        for the rows they supersede. An upload with no aggregates gets one placeholder row.
        """
        paths = uploads.select("target_path").distinct()
        existing = materialize(
            self._ledger.read().join(paths, "target_path", "semi"), "known-uploads"
        )
        promoted = materialize(
            uploads.select(*_UPLOAD_FIELDS, F.lit(True).alias("is_new"))
            .union(existing.select(*_UPLOAD_FIELDS, F.lit(False)))
            .groupBy("target_path")
            .agg(F.max(F.struct(*UPLOAD_RECENCY_COLUMNS, "is_new")).alias("newest"))
            .select("target_path", "newest.*")
            .filter("is_new"),
            "promoted-uploads",
        )
        inserts = promoted.join(_aggregate_upload_sums(lines), "upload_id", "left")
        tombstones = existing.join(promoted, "target_path", "semi").withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        )
        return tombstones.unionByName(
            inserts.drop("is_new").withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )

    def _catch_up(self) -> None:
        """Apply any pending ledger versions to the report."""
        sign = F.when(F.col(TOMBSTONE_COLUMN), -1).otherwise(1)
        for version in range(
            self._totals.last_version() + 1, self._ledger.last_version() + 1
        ):
            changes = self._ledger.changes(version)
            totals = (
                self._totals.read()
                .union(
                    changes.select(
                        *_GROUP_KEY_FIELDS,
                        *(sign * F.col(name) for name in _SUM_FIELDS),
                    )
                )
                .groupBy(*_GROUP_KEY_FIELDS)
                .agg(*(F.sum(name).alias(name) for name in _SUM_FIELDS))
            )
            self._totals.replace(totals.filter(F.col("tx_count") > 0), version)


def _aggregate_upload_sums(lines: DataFrame) -> DataFrame:
    cents = F.col("written.cents")
    return (
        complete_rows(parse_priced_lines(lines))
        .filter(is_discounted())
        .withColumn("vast_revenue", F.when(cents.isNull(), F.col("written.revenue")))
        .groupBy("upload_id", *_GROUP_KEY_FIELDS)
        .agg(
            F.count("*").alias("tx_count"),
            F.sum(F.zeroifnull(cents)).alias("revenue_cents"),
        )
    )
