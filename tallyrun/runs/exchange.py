"""Import and export run entries as JSON results files."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyrun.functions.labels import split_label
from tallyrun.functions.numbers import nan_to_null
from tallyrun.operators.layout import ensure_parallelism
from tallyrun.runs.log import RunLog
from tallyrun.runs.selection import ENTRY_RECENCY_COLUMNS, get_latest_runs
from tallyrun.session import get_shuffle_partitions
from tallyrun.sources import results_files
from tallyrun.sources.files import safe_file_name_column


def load_files(run_files_df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse results files and return the typed entries and the quarantined unreadable files.

    Both are written in one pass to ``file_rows`` under ``folder``, partitioned by ``readable``.
    """
    parsed_df = results_files.file_rows(ensure_parallelism(run_files_df))
    path = f"{folder}/file_rows"
    _overwrite_writer(parsed_df, "readable").parquet(path)
    stored_df = run_files_df.sparkSession.read.schema(parsed_df.schema).parquet(path)
    return results_files.entries_of(stored_df), results_files.unreadable_of(stored_df)


def merge_files(run_log: RunLog, run_files_df: DataFrame, folder: str) -> DataFrame:
    """Merge results files into the run log and return it with the action taken for each label.

    Unreadable files and entries with no label or timestamp are listed in ``<folder>/left_out``.
    """
    entries_df, unreadable_df = load_files(run_files_df, folder)
    reason = F.when(F.col("experiment").isNull(), "no_label").when(
        F.col("saved_at").isNull(), "no_timestamp"
    )
    invalid_df = entries_df.select(
        "file_id", "entry_no", reason.alias("reason")
    ).dropna(subset="reason")
    rejected_df = invalid_df.union(
        unreadable_df.select("file_id", F.lit(None), F.lit("unreadable_file"))
    )
    rejected_df.write.parquet(f"{folder}/left_out", mode="overwrite")
    return run_log.merge(entries_df)


def build_cluster_files(entries_df: DataFrame) -> DataFrame:
    """Build one JSON array per cluster with the latest entry for each label, oldest first.

    Entries are deduplicated before aggregation, so file size is bounded by a cluster's label count.
    """
    cleaned_checkpoints = F.transform_values(
        "checkpoints",
        lambda _, metrics: metrics.withField(
            "elapsed_s", nan_to_null(metrics["elapsed_s"])
        ).withField("ram_mb", nan_to_null(metrics["ram_mb"])),
    )
    sorted_json = F.sort_array(
        F.collect_list(F.struct(*ENTRY_RECENCY_COLUMNS, "json"))
    )["json"]
    return (
        get_latest_runs(entries_df)
        .withColumns(
            {
                "cluster": split_label()["cluster"],
                "total_s": nan_to_null("total_s"),
                "peak_ram_mb": nan_to_null("peak_ram_mb"),
                "checkpoints": cleaned_checkpoints,
            }
        )
        .filter(F.col("cluster").isNotNull())
        .select(
            "cluster", *ENTRY_RECENCY_COLUMNS, results_files.entry_json().alias("json")
        )
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n_entries"),
            F.max("saved_at").alias("last_saved_at"),
            F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias(
                "json_text"
            ),
        )
    )


def export_files(cluster_files_df: DataFrame, folder: str) -> str:
    """Overwrite the previous export with the ``build_cluster_files`` output and return its path."""
    path = f"{folder}/results"
    export_df = cluster_files_df.select(
        safe_file_name_column(F.col("cluster")).alias("cluster"), "json_text"
    )
    # File creation dominates the cost, so repartition to write in parallel even for small data.
    repartitioned_df = export_df.repartition(
        get_shuffle_partitions(export_df.sparkSession), "cluster"
    )
    _overwrite_writer(repartitioned_df, "cluster").text(path)
    return path


def _overwrite_writer(df: DataFrame, partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, regardless of the session's overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by)
