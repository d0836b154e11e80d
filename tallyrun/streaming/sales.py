"""Sales reports on a stream of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrun.sales import rankings, report, rows
from tallyrun.schemas import (
    DOUBLE,
    INT,
    TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
    make_struct_type,
)
from tallyrun.sources.workspace import scratch_scope
from tallyrun.streaming.live_table import LiveTable


class LiveRevenueReport(LiveTable):
    """The streaming revenue report. The state holds one row of exact sums per market."""

    inputs = ("shop_transactions",)
    schema = report.REPORT_SCHEMA
    key = report.MARKET_KEY

    def __init__(self, spark: SparkSession, folder: str, category_meta: DataFrame):
        super().__init__(spark, folder)
        self._category_meta = category_meta

    def track(self, transactions: DataFrame) -> DataFrame:
        return report.aggregate_sums(
            rows.prepare_discounted_rows(transactions), report.MARKET_KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(
            report.build_report_from_sums(batch_df, self._category_meta), batch_id
        )


class LiveTopTransactions(LiveTable):
    """The top three transactions by revenue in each category, including ties.

    A row that leaves the top three can never re-enter, so the stored ranking is the only state
    needed. New rows below the cutoff of a full ranking are filtered out before sorting.
    """

    inputs = ("shop_transactions",)
    schema = StructType(
        [*TRANSACTION_SCHEMA, *make_struct_type(revenue=DOUBLE, rank_in_cat=INT)]
    )

    def track(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(*TRANSACTION_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        current_top = self.table.read()
        candidates = rows.prepare_discounted_rows(
            batch_df.union(current_top.select(*TRANSACTION_COLUMNS))
        )
        with scratch_scope(batch_df.sparkSession):
            pruned_candidates = rankings.contenders(candidates, rivals=current_top)
            self.table.replace(rankings.top_per_category(pruned_candidates), batch_id)
