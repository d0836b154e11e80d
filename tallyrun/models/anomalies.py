"""Detect runs with anomalous step metrics relative to runs of the same size and variant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrun.functions.checkpoints import seconds_in_steps, step_heap, step_seconds
from tallyrun.functions.plumbing import evaluate_once
from tallyrun.operators.sketches import aggregate_in_two_stages, quantiles
from tallyrun.plans.steps import REQUIRED_STEPS, STEPS
from tallyrun.sources.workspace import materialize

# The interquartile range of a normal distribution, in standard deviations.
_IQR_SIGMAS = 1.349

# Signals are on a log scale, so this floors each group's spread at about two percent.
_MIN_SPREAD = 0.02

_SIGNALS = (
    "total time",
    *(f"{step} time share" for step in STEPS),
    *(f"{step} heap" for step in STEPS),
)


def score_anomalies(runs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each planned run by its deviation from the baseline for its size and variant.

    The signals are the logs of total time, each step's share of total step time, and each step's
    heap usage. Using shares avoids flagging every step on a uniformly slow cluster. A signal's
    deviation is its absolute robust z-score, based on the median and IQR to limit the influence
    of outliers. ``score`` is the root mean square of a run's deviations, and ``is_suspect`` flags
    runs with a deviation above ``threshold`` or a required step with no timing.
    """
    run_signals = materialize(_with_signals(runs), "signals")
    quartile_aggs = {
        f"quartiles_{index}": quantiles(F.col("signals")[index], [0.25, 0.5, 0.75])
        for index in range(len(_SIGNALS))
    }
    stats = aggregate_in_two_stages(run_signals, ["size", "variant"], quartile_aggs)
    # Safe to broadcast: one row per size and variant, regardless of the number of runs.
    baselines = F.broadcast(
        stats.select("size", "variant", F.array(*quartile_aggs).alias("typical"))
    )

    def robust_z_score(signal: Column, quartiles: Column) -> Column:
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_SIGMAS, F.lit(_MIN_SPREAD)
        )
        return F.abs(signal - quartiles[1]) / spread

    z_scores = F.array_compact("deviations")
    sum_squares = F.aggregate(z_scores, F.lit(0.0), lambda acc, x: acc + x * x)
    max_z = F.array_max("deviations")
    worst = F.element_at(
        F.lit(list(_SIGNALS)), F.array_position("deviations", max_z).cast("int")
    )
    return (
        run_signals.join(baselines, ["size", "variant"])
        .withColumn(
            "deviations",
            evaluate_once(F.zip_with("signals", "typical", robust_z_score)),
        )
        .select(
            "entry_id",
            "experiment",
            "size",
            "variant",
            F.sqrt(sum_squares / F.greatest(F.size(z_scores), F.lit(1))).alias("score"),
            worst.alias("worst_signal"),
            max_z.alias("worst_deviation"),
            "untimed_steps",
            ((F.col("untimed_steps") > 0) | (max_z > threshold)).alias("is_suspect"),
        )
    )


def _with_signals(runs: DataFrame) -> DataFrame:
    """Compute each run's ``signals`` in ``_SIGNALS`` order. Missing or zero metrics become null."""
    steps = F.lit(list(STEPS))
    shares = F.transform(
        steps, lambda step: F.try_divide(step_seconds(step), "steps_s")
    )
    metrics = F.concat(F.array("total_s"), shares, F.transform(steps, step_heap))
    untimed_steps = F.filter(
        F.lit(list(REQUIRED_STEPS)), lambda step: step_seconds(step) <= 0
    )
    return runs.withColumn("steps_s", evaluate_once(seconds_in_steps())).select(
        "entry_id",
        "experiment",
        "size",
        "variant",
        F.size(untimed_steps).alias("untimed_steps"),
        F.transform(metrics, F.ln).alias("signals"),
    )
