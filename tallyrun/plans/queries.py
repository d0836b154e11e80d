"""Experiment plan queries. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyrun.plans import matrix
from tallyrun.plans.options import read_variants
from tallyrun.sources.tables import read_table


def experiment_matrix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every planned run with its label, CLI flags and run order."""
    clusters_df = read_table(spark, data_dir, "storage_clusters")
    return matrix.build_run_matrix(clusters_df, read_variants(spark, data_dir))


def matrix_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing planned runs and the resume point for each cluster and size."""
    return matrix.find_resume_points(
        read_table(spark, data_dir, "storage_clusters"),
        read_table(spark, data_dir, "run_entries"),
        read_variants(spark, data_dir),
    )
