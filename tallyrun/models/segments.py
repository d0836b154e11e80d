"""User segmentation by purchase share per vertical."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import evaluate_once, nested_literal
from tallyrun.sales.rows import enrich
from tallyrun.sources.tables import collect_config_rows
from tallyrun.sources.workspace import materialize

_PROFILES_PER_TASK = 200_000


def segment_users(
    complete_sales: DataFrame,
    category_meta: DataFrame,
    n_segments: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Return each user's k-means ``segment`` and ``distance`` from that segment's mean profile.

    A profile is the share of a user's purchases in each vertical; unlisted categories are grouped
    into one additional vertical.
    """
    vertical_rows = collect_config_rows(
        category_meta.select("vertical").distinct(), "verticals"
    )
    verticals = [*sorted(row.vertical for row in vertical_rows), None]
    shares = [
        F.count_if(F.col("vertical").eqNullSafe(name)) / F.count("*")
        for name in verticals
    ]
    users = materialize(
        enrich(complete_sales, category_meta)
        .groupBy("user_id")
        .agg(F.count("*").alias("tx_count"), F.array(*shares).alias("profile")),
        "profiles",
    )
    centroids = nested_literal(
        _fit_centroids(users, n_segments, seed), "array<array<double>>"
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    user_distances = users.withColumn(
        "distances", evaluate_once(F.transform(centroids, _distance_to_centroid))
    )
    assignments = user_distances.withColumn("segment", nearest_index.cast("int"))
    mean_profile = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(verticals))))
    # Small enough to broadcast: one row per segment.
    segment_means = F.broadcast(
        assignments.groupBy("segment").agg(mean_profile.alias("centre"))
    )
    return assignments.join(segment_means, "segment").select(
        "user_id",
        "tx_count",
        "segment",
        _distance_to_centroid(F.col("centre")).alias("distance"),
    )


def _distance_to_centroid(centre: Column) -> Column:
    diffs = F.zip_with("profile", centre, lambda x, y: x - y)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _fit_centroids(users: DataFrame, n_segments: int, seed: int) -> list[list[float]]:
    """Fit k-means to the distinct profiles, each weighted by its user count."""
    weighted = users.groupBy("profile").agg(F.count("*").alias("users"))
    profiles = materialize(weighted, "distinct-profiles")
    n_profiles = profiles.count()
    if n_profiles <= n_segments:
        return sorted(row.profile for row in profiles.collect())
    # Random initialization depends on partitioning and row order, so make both deterministic.
    partitioned = profiles.repartition(ceil(n_profiles / _PROFILES_PER_TASK), "profile")
    sorted_profiles = partitioned.sortWithinPartitions("profile")
    features_df = sorted_profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=n_segments, seed=seed, weightCol="users", maxIter=100).fit(
        features_df
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
