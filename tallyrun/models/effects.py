"""Model a run metric as the sum of a workload effect and a cluster effect.

A workload is a (size, variant) pair. There are few workloads but arbitrarily many clusters. Given
the workload effects, each cluster effect has a closed form. Substituting it into the normal
equations leaves a small system, sized by the number of workloads, to which each cluster adds a
term. Spark sums the terms, so the exact solution takes a single pass with no iteration.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.plumbing import nested_literal
from tallyrun.operators.joins import lookup_join
from tallyrun.plans.options import Variant
from tallyrun.plans.sizes import SIZES, size_order
from tallyrun.sources.workspace import materialize


class EffectsModel(NamedTuple):
    """A fitted model with shared (workload and trait) effects and per-cluster effects."""

    common: Column
    clusters: DataFrame

    def predict(self, runs: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column to planned runs. Unseen clusters get a zero cluster effect."""
        effects = materialize(
            self.clusters.select("cluster", "cluster_effect"), "cluster-effects"
        )
        fitted = self.common + F.coalesce("cluster_effect", F.lit(0.0))
        return (
            lookup_join(runs, effects, ["cluster"])
            .withColumn(output_col, fitted)
            .drop("cluster_effect")
        )


def fit_effects(
    runs: DataFrame,
    target: Column,
    variants: Sequence[Variant],
    traits: Sequence[str] = (),
    penalty: float = 1.0,
) -> EffectsModel:
    """Fit a least squares model to planned runs, with an L2 ``penalty`` on cluster effects.

    ``traits`` are numeric feature columns describing a run's cluster. Each gets a slope,
    regularized with the same penalty.
    """
    indices = {variant.name: index for index, variant in enumerate(variants)}
    workload = (
        size_order() * len(variants)
        + nested_literal(indices, "map<string,int>")[F.col("variant")]
    )
    clusters = materialize(
        runs.groupBy("cluster", *traits, workload.alias("workload"))
        .agg(F.count("*").alias("n"), F.sum(target).alias("total"))
        .groupBy("cluster", *traits)
        .agg(
            F.sum("n").alias("n_runs"),
            F.collect_list(F.struct("workload", "n", "total")).alias("workloads"),
        ),
        "cluster-sums",
    )
    workload_effects, slopes = _solve_normal_equations(
        clusters, len(variants), traits, penalty
    )
    effects = nested_literal(workload_effects, "array<double>")
    trait_effect = sum(
        (F.col(trait) * slope for trait, slope in zip(traits, slopes)), F.lit(0.0)
    )
    residual_sum = F.aggregate(
        "workloads",
        F.lit(0.0),
        lambda acc, x: acc
        + x["total"]
        - x["n"] * (effects[x["workload"]] + trait_effect),
    )
    cluster_effect = (residual_sum / (F.col("n_runs") + penalty)).alias(
        "cluster_effect"
    )
    return EffectsModel(
        effects[workload] + trait_effect,
        clusters.select("cluster", "n_runs", cluster_effect),
    )


def _solve_normal_equations(
    clusters: DataFrame, n_variants: int, traits: Sequence[str], penalty: float
) -> tuple[list[float], list[float]]:
    """Solve for the workload effects and trait slopes."""
    n_workloads = len(SIZES) * n_variants
    n_unknowns = n_workloads + len(traits)
    compute_terms = partial(
        _compute_equation_terms, n_workloads=n_workloads, traits=traits, penalty=penalty
    )
    batch_terms = clusters.mapInArrow(compute_terms, "cell long, term double")
    term_sums = batch_terms.groupBy("cell").sum("term").toArrow()
    system = np.zeros((n_unknowns, n_unknowns + 1))
    system.flat[term_sums[0].to_numpy()] = term_sums[1].to_numpy()
    matrix, rhs = system[:, :-1], system[:, -1]
    matrix[n_workloads:, n_workloads:] += penalty * np.eye(len(traits))

    observed = matrix.diagonal() > 0
    solution = np.full(n_unknowns, np.nan)
    solution[observed] = np.linalg.solve(
        matrix[np.ix_(observed, observed)], rhs[observed]
    )
    effects = solution[:n_workloads].reshape(len(SIZES), n_variants)
    return (
        _impute_missing_effects(effects).ravel().tolist(),
        solution[n_workloads:].tolist(),
    )


def _compute_equation_terms(
    batches: Iterator[pa.RecordBatch],
    n_workloads: int,
    traits: Sequence[str],
    penalty: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster batch's contribution to the augmented matrix (right-hand side last)."""
    for batch in batches:
        workloads = batch["workloads"]
        stats = workloads.flatten()
        cluster_index = np.repeat(
            np.arange(len(batch)), workloads.value_lengths().to_numpy()
        )
        n = stats.field("n").to_numpy()
        total = stats.field("total").to_numpy()

        # One row per cluster and workload: one-hot encoded workload, traits and mean target.
        rows = np.zeros((len(stats), n_workloads + len(traits) + 1))
        rows[np.arange(len(stats)), stats.field("workload").to_numpy()] = 1
        for index, trait in enumerate(traits, start=n_workloads):
            rows[:, index] = batch[trait].to_numpy()[cluster_index]
        rows[:, -1] = total / n

        weighted = rows * n[:, None]
        sums = np.add.reduceat(
            weighted, np.searchsorted(cluster_index, np.arange(len(batch)))
        )
        absorbed = sums.T @ (sums / (batch["n_runs"].to_numpy() + penalty)[:, None])
        terms = (rows.T @ weighted - absorbed)[:-1].ravel()
        yield pa.record_batch({"cell": np.arange(len(terms)), "term": terms})


def _impute_missing_effects(effects: np.ndarray) -> np.ndarray:
    """Impute unobserved workload effects with the mean for their size, or the overall mean."""
    observed_effects = np.ma.masked_invalid(effects)
    overall_mean = observed_effects.mean() if observed_effects.count() else 0.0
    size_means = np.ma.filled(
        observed_effects.mean(axis=1, keepdims=True), overall_mean
    )
    return np.where(np.isnan(effects), size_means, effects)
