"""The experiment matrix: every variant at every size on every cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.labels import build_label
from tallyrun.functions.plumbing import nested_literal
from tallyrun.operators.ordering import with_running_totals
from tallyrun.plans.options import Variant, variant_names
from tallyrun.plans.sizes import SIZES, size_rows


def build_run_matrix(clusters: DataFrame, variants: Sequence[Variant]) -> DataFrame:
    """List every run with its label and flags; ``run_order`` sorts by size, cluster and variant."""
    indexed_clusters = with_running_totals(
        clusters.select(F.col("cluster_tag").alias("cluster")),
        {"clusters": F.lit(1)},
        ["cluster"],
    )
    variant_sweep = nested_literal(
        [
            {
                "variant": variant.name,
                "flags": variant.options.flags(),
                "place": position,
            }
            for position, variant in enumerate(variants, start=1)
        ],
        "array<struct<variant:string,flags:string,place:int>>",
    )
    sweep_index = F.col("size_ord") * F.col("clusters_total") + F.col("clusters_before")
    return (
        indexed_clusters.select(
            "*", F.posexplode(F.lit(list(SIZES))).alias("size_ord", "size")
        )
        .select("*", F.inline(variant_sweep))
        .select(
            "size",
            "cluster",
            "variant",
            build_label().alias("experiment"),
            size_rows().alias("n_rows"),
            (sweep_index * len(variants) + F.col("place")).alias("run_order"),
            "flags",
        )
    )


def find_resume_points(
    clusters: DataFrame, entries: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """For each cluster and size, return the variants that have not run yet and the next to run.

    Runs are joined on their full label, since a cluster name may itself contain underscores.
    """
    last_saved = entries.groupBy("experiment").agg(F.max("saved_at").alias("saved_at"))
    names = nested_literal(variant_names(variants), "array<string>")
    planned_runs = (
        clusters.select(
            F.col("cluster_tag").alias("cluster"),
            F.explode(F.lit(list(SIZES))).alias("size"),
        )
        .select("*", F.posexplode_outer(names).alias("place", "variant"))
        .withColumn("experiment", F.when(F.col("variant").isNotNull(), build_label()))
    )
    missing_indices = F.sort_array(
        F.collect_list(F.when(F.col("saved_at").isNull(), F.col("place")))
    )
    return (
        planned_runs.join(last_saved, "experiment", "left")
        .groupBy("cluster", "size")
        .agg(
            F.count("saved_at").cast("int").alias("n_done"),
            F.transform(missing_indices, lambda i: names[i]).alias("missing"),
            F.max("saved_at").alias("last_saved_at"),
        )
        .select(
            "cluster",
            "size",
            "n_done",
            F.size("missing").alias("n_missing"),
            F.array_join("missing", ",").alias("missing_variants"),
            F.get("missing", 0).alias("next_variant"),
            "last_saved_at",
        )
    )
