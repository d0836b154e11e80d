"""Attribute speedups to options and steps, and test their statistical significance."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrun.functions.checkpoints import step_seconds
from tallyrun.functions.labels import split_label
from tallyrun.functions.plumbing import nested_literal
from tallyrun.plans.options import BASELINE, Variant
from tallyrun.plans.steps import STEPS
from tallyrun.runs.selection import (
    SETUP_KEY,
    distinct_runs,
    baseline_value,
    filter_planned_runs,
    filter_timed_runs,
)

# Series coefficients for the 97.5% quantile of Student's t, in powers of 1 / degrees of freedom
# (Abramowitz and Stegun, 26.7.5). The error is below 1% for two or more degrees of freedom.
T_QUANTILE_SERIES = (1.95996, 2.37227, 2.82250, 2.55585, 1.58953)


def compute_option_effects(
    cells_df: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Compute the speedup from enabling each option with all others held constant, per size.

    Cells are only compared within a setup, which controls for differences in cluster speed.
    """
    variant_pairs = nested_literal(
        _find_single_option_pairs(variants),
        "array<struct<option_name:string,off:string,on:string>>",
    )
    totals_by_variant = F.map_from_entries(
        F.collect_list(F.struct("variant", "total_s"))
    )
    speedup = F.col("totals")[F.col("off")] / F.col("totals")[F.col("on")]
    return (
        filter_timed_runs(cells_df)
        .groupBy(*SETUP_KEY)
        .agg(totals_by_variant.alias("totals"))
        .select("size", "totals", F.inline(variant_pairs))
        .filter(speedup.isNotNull())
        .groupBy("size", "option_name")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(speedup > 1).alias("n_faster"),
            F.exp(F.avg(F.log(speedup))).alias("mean_speedup"),
        )
    )


def compute_step_gains(cells_df: DataFrame) -> DataFrame:
    """Compare mean durations across clusters with the baseline, per size, variant and step.

    A cell is included only if it has a baseline and both have at least one positive step duration.
    """
    step_durations = F.transform(F.lit(list(STEPS)), step_seconds)
    variant_s, baseline_s = (
        F.col(name)[F.col("step_ord")] for name in ("seconds", "baseline")
    )
    return (
        cells_df.withColumn("seconds", step_durations)
        .filter(F.array_max("seconds") > 0)
        .withColumn("baseline", baseline_value(F.col("seconds")))
        .filter(F.col("baseline").isNotNull() & (F.col("variant") != BASELINE))
        .select("*", F.posexplode(F.lit(list(STEPS))).alias("step_ord", "step"))
        .groupBy("size", "variant", "step", "step_ord")
        .agg(
            F.count("*").alias("n_clusters"),
            F.avg(variant_s).alias("mean_s"),
            F.avg(baseline_s).alias("baseline_s"),
            F.avg(baseline_s - variant_s).alias("saved_s"),
        )
    )


def compute_speedup_intervals(
    entries_df: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Estimate each variant's speedup from all runs, with a 95% confidence interval and a verdict.

    The variance of log runtime is pooled across all variants in a setup, so a variant with a single
    run still gets an interval. The interval is null if the setup has fewer than two reruns.
    """
    n_runs = F.col("n_runs")
    mean_log_s = F.col("mean")
    log_s = F.log("total_s")
    setup_window = Window.partitionBy(*SETUP_KEY)
    stats_df = (
        distinct_runs(filter_planned_runs(entries_df, variants))
        .groupBy("experiment")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg(log_s).alias("mean"),
            (F.var_pop(log_s) * F.count("*")).alias("squares"),
        )
        .withColumns(split_label())
        .withColumns(
            {
                "n_baseline_runs": baseline_value(n_runs),
                "gain": baseline_value(mean_log_s) - mean_log_s,
                "reruns": F.sum(n_runs - 1).over(setup_window),
                "squares": F.sum("squares").over(setup_window),
            }
        )
        .filter(F.col("gain").isNotNull() & (F.col("variant") != BASELINE))
    )
    log_speedup = F.col("gain")
    dof = F.when(F.col("reruns") >= 2, F.col("reruns"))
    t_quantile = sum(
        coeff / dof**power for power, coeff in enumerate(T_QUANTILE_SERIES)
    )
    variance = F.col("squares") / dof * (1 / n_runs + 1 / F.col("n_baseline_runs"))
    margin = t_quantile * F.sqrt(variance)
    verdict = (
        F.when(log_speedup > margin, "faster")
        .when(log_speedup < -margin, "slower")
        .otherwise("unclear")
    )
    return stats_df.select(
        *SETUP_KEY,
        "variant",
        "n_runs",
        "n_baseline_runs",
        F.exp(log_speedup).alias("speedup"),
        F.exp(log_speedup - margin).alias("speedup_low"),
        F.exp(log_speedup + margin).alias("speedup_high"),
        verdict.alias("verdict"),
    )


def _find_single_option_pairs(variants: Sequence[Variant]) -> list[dict[str, str]]:
    """Find pairs of variants that differ only in whether a single option is enabled."""
    name_by_options = {variant.options: variant.name for variant in variants}
    return [
        {
            "option_name": option,
            "off": name_by_options[control_options],
            "on": variant.name,
        }
        for variant in variants
        for option in variant.options.active()
        if (control_options := replace(variant.options, **{option: 0}))
        in name_by_options
    ]
