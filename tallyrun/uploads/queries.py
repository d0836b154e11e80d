"""Queries on the uploaded files in a data directory.

Jobs store their tables in ``folder`` so the next run can resume from them. By default, each run
starts in a new working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyrun.operators.batches import REPLAY_BATCHES
from tallyrun.sources.formats import write_files
from tallyrun.sources.tables import read_table
from tallyrun.sources.workspace import new_working_folder
from tallyrun.uploads import checks
from tallyrun.uploads.incremental import IncrementalRevenueReport
from tallyrun.uploads.ingest import IngestedLines
from tallyrun.uploads.publish import PublishedDatasets


def _read_uploads_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def upload_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's loaded row count with the count declared by its sender."""
    return checks.check_row_counts(*_read_uploads_and_lines(spark, data_dir))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all its lines."""
    return checks.infer_column_types(read_table(spark, data_dir, "upload_lines"))


def csv_ingest_job(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Ingest all uploaded lines, quarantine malformed ones and return each line's parse result."""
    folder = folder or new_working_folder(spark, "ingest")
    ingested = IngestedLines(spark, folder)
    ingested.load(read_table(spark, data_dir, "upload_lines"))
    return ingested.outcomes()


def dataset_publish_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish each path's latest complete upload, write the paths to resend and return the lines."""
    folder = folder or new_working_folder(spark, "published")
    datasets = PublishedDatasets(spark, folder)
    datasets.publish(*_read_uploads_and_lines(spark, data_dir))
    write_files(datasets.to_send_again(), folder, "send_again")
    return datasets.lines()


def incremental_revenue_merge(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Merge all uploads into a stored revenue report in batches and return the final report."""
    folder = folder or new_working_folder(spark, "upload-revenue")
    revenue = IncrementalRevenueReport(spark, folder)
    revenue.merge(*_read_uploads_and_lines(spark, data_dir), n_batches=REPLAY_BATCHES)
    return revenue.report(read_table(spark, data_dir, "category_meta"))
