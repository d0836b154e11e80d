"""Flatten and validate individual run entries. None of these transformations shuffle."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tallyrun.functions.checkpoints import highest_heap, seconds_in_steps
from tallyrun.functions.labels import split_label
from tallyrun.functions.numbers import nan_to_null
from tallyrun.functions.plumbing import nested_literal
from tallyrun.plans.options import Variant
from tallyrun.plans.sizes import SIZES
from tallyrun.plans.steps import REQUIRED_STEPS, step_order
from tallyrun.schemas import OPTIONS_SCHEMA, STRING

# Durations are rounded to milliseconds, so the sum of the steps may slightly exceed the total.
TOTAL_TOLERANCE_S = 0.0055


def explode_active_options(entries_df: DataFrame) -> DataFrame:
    """Return one row per entry and enabled option, casting true to 1."""
    option_structs = [
        F.struct(
            F.lit(name).alias("option_name"),
            F.col("opts")[name].cast("int").alias("option_value"),
        )
        for name in OPTIONS_SCHEMA.fieldNames()
    ]
    return (
        entries_df.select("entry_id", "experiment", F.inline(F.array(*option_structs)))
        .filter(F.col("option_value") != 0)
        .select("entry_id", "option_name", "experiment", "option_value")
    )


def explode_steps(entries_df: DataFrame) -> DataFrame:
    """Return one row per entry and recorded step; ``is_peak`` flags the entry's peak heap usage."""
    heap_mb = nan_to_null("reading.ram_mb")
    return (
        entries_df.withColumn("max_ram_mb", highest_heap())
        .select("*", F.explode("checkpoints").alias("step", "reading"))
        .select(
            "entry_id",
            "step",
            "experiment",
            step_order(F.col("step")).alias("step_ord"),
            F.coalesce(nan_to_null("reading.elapsed_s"), F.lit(0.0)).alias("elapsed_s"),
            heap_mb.alias("ram_mb"),
            "max_ram_mb",
            F.coalesce(heap_mb == F.col("max_ram_mb"), F.lit(False)).alias("is_peak"),
        )
    )


def audit_entries(entries_df: DataFrame, variants: Sequence[Variant]) -> DataFrame:
    """Return one row per entry and failed check on its label, options, steps, peak heap or total."""
    opts = F.col("opts")
    total_s = nan_to_null("total_s")
    opts_by_variant = {variant.name: asdict(variant.options) for variant in variants}
    expected_opts = nested_literal(opts_by_variant, MapType(STRING, OPTIONS_SCHEMA))[
        F.col("variant")
    ]
    missing_steps = F.array_except(
        F.lit(list(REQUIRED_STEPS)), F.map_keys("checkpoints")
    )
    step_excess_s = seconds_in_steps() - total_s
    checks = {
        "bad_label": F.col("variant").isNull(),
        "unplanned": F.col("size").isNotNull()
        & (~F.col("size").isin(*SIZES) | expected_opts.isNull()),
        "options_differ": expected_opts.isNotNull() & ~opts.eqNullSafe(expected_opts),
        "options_conflict": (opts["cache"] & opts["cache_prefilter"])
        | ((opts["repartition"] > 0) & (opts["aqe"] | (opts["coalesce"] > 0))),
        "missing_step": F.col("checkpoints").isNull() | (F.size(missing_steps) > 0),
        "peak_differs": ~nan_to_null("peak_ram_mb").eqNullSafe(highest_heap()),
        "bad_total": total_s.isNull()
        | (total_s <= 0)
        | (step_excess_s > TOTAL_TOLERANCE_S),
    }
    failures = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return entries_df.withColumns(split_label()).select(
        "entry_id", F.explode(failures).alias("problem")
    )
