"""Convert an experiment's CSV input and JSON results to a data directory for the named queries."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun import schemas
from tallyrun.operators.ordering import with_rank
from tallyrun.plans.options import STANDARD_VARIANTS
from tallyrun.sources import catalog, results_files
from tallyrun.sources.tables import create_literal_table, table_path
from tallyrun.sources.workspace import materialize


def write_data_folder(
    transactions_df: DataFrame, run_files_df: DataFrame, data_dir: str
) -> None:
    """Write transactions, run entries and the standard config tables as Parquet.

    Existing config tables are left unchanged. Fails if transactions or run entries already exist.
    """
    transactions_df.write.parquet(table_path(data_dir, "shop_transactions"))
    _assign_entry_ids(run_files_df).write.parquet(table_path(data_dir, "run_entries"))
    config_tables = {
        "category_meta": [category[:3] for category in catalog.CATEGORIES],
        "price_ranges": catalog.STANDARD_PRICE_RANGES,
        "storage_clusters": catalog.STORAGE_CLUSTERS,
        "run_variants": [
            (name, order, asdict(opts)) for name, order, opts in STANDARD_VARIANTS
        ],
    }
    for name, rows in config_tables.items():
        config_df = create_literal_table(
            transactions_df.sparkSession, rows, schemas.TABLES[name]
        )
        config_df.write.parquet(table_path(data_dir, name), mode="ignore")


def _assign_entry_ids(run_files_df: DataFrame) -> DataFrame:
    """Drop entries missing a label or timestamp, and assign ids in chronological order."""
    entries_df = results_files.entries_of(results_files.file_rows(run_files_df))
    valid_df = entries_df.filter(
        F.col("experiment").isNotNull() & F.col("saved_at").isNotNull()
    )
    sort_keys = ["saved_at", "file_id", "entry_no"]
    ranked_df = with_rank(materialize(valid_df, "file-entries"), "entry_id", sort_keys)
    return ranked_df.select(*schemas.RUN_ENTRY_SCHEMA.fieldNames())
