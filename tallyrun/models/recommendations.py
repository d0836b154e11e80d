"""Product recommendations for each user.

Users with the same favourite category form an audience. A product's score is its share of that
audience's purchases, smoothed towards its global share when the audience is small.

Products are ranked once per audience and once globally. For a user who owns ``k`` products, the
top ``n`` new ones are within the first ``k + n`` ranks of the audience ranking, falling back to the
global ranking. Looking up only those ranks is exact, and linear in the number of purchases rather
than in users times products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.operators.grouping import (
    aggregate_high_cardinality,
    create_small_task_session,
    estimate_task_count,
)
from tallyrun.operators.joins import lookup_join
from tallyrun.operators.layout import repeat_rows
from tallyrun.operators.ordering import with_rank
from tallyrun.sources.workspace import materialize

_USER_PRODUCT_KEY = ("user_id", "product_id")

# Sentinel ID. Real audience IDs are non-negative category hashes, as numeric keys group faster.
_GLOBAL_AUDIENCE = -1

# Weight of the global prior, in pseudo-purchases per audience.
_PRIOR_PURCHASES = 200

# Cap on a user's weight, which is the number of their other purchases in the audience's category.
_MAX_USER_WEIGHT = 8


def recommend_products(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products for each user in ``purchases``, excluding those they own."""
    spark = purchases.sparkSession
    n_purchases = purchases.count()
    category_hash = F.min(F.shiftrightunsigned(F.xxhash64("category"), 1)).alias(
        "category"
    )
    user_products = materialize(
        aggregate_high_cardinality(purchases, _USER_PRODUCT_KEY, category_hash),
        "bought",
        create_small_task_session(spark, n_purchases),
    )
    users = materialize(_build_user_profiles(user_products), "audiences")
    rankings = materialize(_rank_products_by_audience(user_products, users), "shelves")
    score_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    # A user with k products contributes k owned rows and k + n candidate rows.
    n_tasks = estimate_task_count(spark, 2 * n_purchases + n * users.count())
    recommendations = (
        lookup_join(
            _select_candidate_ranks(users, rankings, n),
            rankings,
            ["shelf", "shelf_place"],
            "inner",
        )
        .select("user_id", "product_id", "score", F.lit(False).alias("is_owned"))
        .union(user_products.select("user_id", "product_id", F.lit(None), F.lit(True)))
        .repartition(n_tasks, *_USER_PRODUCT_KEY)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(~F.col("is_owned"))
        .select(
            "user_id",
            F.row_number().over(score_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= n)
    )
    return materialize(recommendations, "offers", spark)


def _build_user_profiles(user_products: DataFrame) -> DataFrame:
    """Return each user's favourite category, product count in it, and total product count."""
    return (
        user_products.groupBy("user_id", "category")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(F.struct(-F.col("count"), "category"))["category"].alias("audience"),
            F.max("count").alias("n_favourite"),
            F.sum("count").alias("n_owned"),
        )
    )


def _rank_products_by_audience(user_products: DataFrame, users: DataFrame) -> DataFrame:
    """Compute product ``score`` and rank (``shelf_place``) per audience (``shelf``) and globally.

    Scores are counts rather than shares: normalizing by audience size would not change the order.
    Global scores are shifted below zero so that they rank after audience-specific scores.
    """
    # Exclude a purchase from its own weight, or every product would look typical of its category.
    other_purchases = F.col("n_favourite") - (
        F.col("category") == F.col("audience")
    ).cast("int")
    user_weight = F.least(other_purchases, F.lit(_MAX_USER_WEIGHT))
    weighted_counts = materialize(
        lookup_join(user_products, users, ["user_id"], "inner")
        .groupBy("product_id", F.col("audience").alias("shelf"))
        .agg(F.sum(user_weight).alias("votes"), F.count("*").alias("buyers")),
        "votes",
    )
    priors = weighted_counts.groupBy("product_id").agg(
        (F.sum("buyers") * _PRIOR_PURCHASES / max(user_products.count(), 1)).alias(
            "prior"
        )
    )
    scored = (
        weighted_counts.join(priors, "product_id")
        .select("shelf", "product_id", (F.col("votes") + F.col("prior")).alias("score"))
        .union(
            priors.select(
                F.lit(_GLOBAL_AUDIENCE), "product_id", F.col("prior") - _PRIOR_PURCHASES
            )
        )
    )
    order_by = [-F.col("score"), "product_id"]
    return with_rank(materialize(scored, "scores"), "shelf_place", order_by, ["shelf"])


def _select_candidate_ranks(users: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """List each user's top audience ranks, plus global ranks if the audience has too few."""
    ranking_sizes = rankings.groupBy(F.col("shelf").alias("audience")).agg(
        F.count("*").alias("length")
    )
    max_rank = F.col("n_owned") + n
    audience_ids = F.array_compact(
        F.array("audience", F.when(max_rank > F.col("length"), _GLOBAL_AUDIENCE))
    )
    user_audiences = lookup_join(
        users, materialize(ranking_sizes, "shelf-lengths"), ["audience"], "inner"
    ).select("user_id", "n_owned", F.explode(audience_ids).alias("shelf"))
    return repeat_rows(user_audiences, max_rank, "shelf_place")
