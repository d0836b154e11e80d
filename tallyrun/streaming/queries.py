"""Streaming jobs that process all available data in a data folder and then stop.

Given a ``folder``, a job stores its table and checkpoint there, and the next run resumes after the
last committed micro-batch. Otherwise it starts from scratch in a new working folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyrun.plans.options import read_variants
from tallyrun.sources.tables import read_table
from tallyrun.sources.workspace import new_working_folder
from tallyrun.streaming.feeds import (
    run_until_caught_up,
    read_table_streams,
    build_sized_session,
)
from tallyrun.streaming.live_table import LiveTable
from tallyrun.streaming.runs import LiveSpeedupBoard, LiveStepTimes, LiveUnfinishedRuns
from tallyrun.streaming.sales import LiveRevenueReport, LiveTopTransactions
from tallyrun.streaming.sessions import LiveBenchmarkSessions
from tallyrun.streaming.uploads import LiveEnrichedLines, LiveUploadProgress


def _catch_up_and_read(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    table_cls: type[LiveTable],
    *table_args: object
) -> DataFrame:
    table = table_cls(spark, folder or new_working_folder(spark, "live"), *table_args)
    session = (
        spark if folder else build_sized_session(spark, data_dir, *table_cls.inputs)
    )
    run_until_caught_up(
        table.writer(
            *read_table_streams(session, data_dir, table.folder, *table_cls.inputs)
        )
    )
    return table.read()


def stream_revenue_report(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Update the revenue report incrementally from the transaction stream."""
    category_meta = read_table(spark, data_dir, "category_meta")
    return _catch_up_and_read(spark, data_dir, folder, LiveRevenueReport, category_meta)


def stream_top_three_per_category(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain the top three discounted transactions by revenue in each category."""
    return _catch_up_and_read(spark, data_dir, folder, LiveTopTransactions)


def stream_csv_enrichment(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Parse, clean, filter and enrich raw CSV lines as they arrive."""
    category_meta = read_table(spark, data_dir, "category_meta")
    return _catch_up_and_read(spark, data_dir, folder, LiveEnrichedLines, category_meta)


def stream_upload_progress(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Track upload completeness from the upload metadata and line streams."""
    return _catch_up_and_read(spark, data_dir, folder, LiveUploadProgress)


def stream_speedup_board(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Update speedups over the baseline as run entries arrive."""
    return _catch_up_and_read(
        spark, data_dir, folder, LiveSpeedupBoard, read_variants(spark, data_dir)
    )


def stream_step_time_windows(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Aggregate duration and heap usage per step and hour, handling late and duplicate samples."""
    return _catch_up_and_read(spark, data_dir, folder, LiveStepTimes)


def stream_unfinished_runs(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Track runs that have not reached the final step, with the latest step of each."""
    return _catch_up_and_read(spark, data_dir, folder, LiveUnfinishedRuns)


def stream_benchmark_sessions(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Sessionize each cluster's step samples to show how long full benchmark sweeps take."""
    return _catch_up_and_read(spark, data_dir, folder, LiveBenchmarkSessions)
