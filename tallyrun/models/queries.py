"""Entry points that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyrun.models import (
    anomalies,
    demand,
    recommendations,
    run_costs,
    segments,
    variant_choice,
)
from tallyrun.plans.options import read_variants
from tallyrun.runs.selection import get_latest_cells, filter_planned_runs
from tallyrun.sales.rows import complete_rows, prepare_discounted_rows
from tallyrun.sources.tables import read_table


def cluster_slowness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's slowness, controlling for the sizes and variants it ran."""
    variants = read_variants(spark, data_dir)
    runs = filter_planned_runs(read_table(spark, data_dir, "run_entries"), variants)
    return run_costs.estimate_cluster_slowness(runs, variants)


def scaling_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed cost and cost per million rows for each variant and cluster."""
    runs = filter_planned_runs(
        read_table(spark, data_dir, "run_entries"), read_variants(spark, data_dir)
    )
    return run_costs.fit_scaling_curves(runs)


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's total duration in seconds from its size, variant and cluster."""
    variants = read_variants(spark, data_dir)
    runs = filter_planned_runs(read_table(spark, data_dir, "run_entries"), variants)
    clusters = read_table(spark, data_dir, "storage_clusters")
    return run_costs.predict_run_times(runs, clusters, variants)


def heap_pressure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's probability of using more than 75% of a 1 GB heap."""
    variants = read_variants(spark, data_dir)
    runs = filter_planned_runs(read_table(spark, data_dir, "run_entries"), variants)
    clusters = read_table(spark, data_dir, "storage_clusters")
    return run_costs.predict_heap_pressure(runs, clusters, variants)


def run_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each run's step times and heap usage are for its size and variant."""
    runs = filter_planned_runs(
        read_table(spark, data_dir, "run_entries"), read_variants(spark, data_dir)
    )
    return anomalies.score_anomalies(runs)


def variant_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate variants by their pairwise wins on the same cluster and size."""
    variants = read_variants(spark, data_dir)
    cells = get_latest_cells(read_table(spark, data_dir, "run_entries"), variants)
    return variant_choice.fit_variant_strengths(cells, variants)


def variant_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a shortlist that includes a near-fastest variant for every cluster and size."""
    variants = read_variants(spark, data_dir)
    cells = get_latest_cells(read_table(spark, data_dir, "run_entries"), variants)
    return variant_choice.shortlist_variants(cells, variants)


def strategy_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a variant for each cluster and size based on results from the other clusters."""
    variants = read_variants(spark, data_dir)
    cells = get_latest_cells(read_table(spark, data_dir, "run_entries"), variants)
    return variant_choice.recommend_variants(
        cells, read_table(spark, data_dir, "storage_clusters")
    )


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discount and price on purchase quantity for each category."""
    transactions = complete_rows(read_table(spark, data_dir, "shop_transactions"))
    return demand.fit_discount_response(
        transactions, read_table(spark, data_dir, "category_meta")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into six segments by the verticals they buy from."""
    transactions = complete_rows(read_table(spark, data_dir, "shop_transactions"))
    return segments.segment_users(
        transactions, read_table(spark, data_dir, "category_meta")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional products per user based on discounted purchases."""
    discounted_purchases = prepare_discounted_rows(
        read_table(spark, data_dir, "shop_transactions")
    )
    return recommendations.recommend_products(discounted_purchases)
