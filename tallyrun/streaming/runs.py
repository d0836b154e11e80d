"""Run monitoring over streams of run entries and step samples.

Samples may be duplicated or arrive months late, and none may be lost, so there is no watermark.
The state store retains the key of every sample on disk (see ``feeds``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.functions.times import MICROS_PER_SECOND, period_start
from tallyrun.plans.options import BASELINE, Variant, variant_names
from tallyrun.plans.steps import WRITE
from tallyrun.runs.comparison import speedup
from tallyrun.runs.samples import (
    deduplicate_readings,
    step_duration_micros,
    used_heap_bytes,
)
from tallyrun.runs.selection import (
    ENTRY_RECENCY_COLUMNS,
    SETUP_KEY,
    filter_planned_runs,
)
from tallyrun.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, make_struct_type
from tallyrun.session import MIB
from tallyrun.sources.versioned import TOMBSTONE_COLUMN
from tallyrun.streaming.live_table import LiveTable

SECONDS_PER_HOUR = 3600


class LiveSpeedupBoard(LiveTable):
    """Speedup over the baseline for the latest run of each label.

    The state has one row per setup, holding the latest run of each variant. Any entry therefore
    re-emits its whole setup, and a new baseline updates the other variants without a lookup.
    """

    inputs = ("run_entries",)
    schema = make_struct_type(
        cluster=STRING,
        size=STRING,
        variant=STRING,
        entry_id=LONG,
        total_s=DOUBLE,
        baseline_s=DOUBLE,
        speedup=DOUBLE,
    )
    key = (*SETUP_KEY, "variant")

    def __init__(self, spark: SparkSession, folder: str, variants: Sequence[Variant]):
        super().__init__(spark, folder)
        self._variants = variants

    def track(self, entries: DataFrame) -> DataFrame:
        run = F.struct(*ENTRY_RECENCY_COLUMNS, "variant", "total_s")
        latest_by_variant = {
            name: F.max(F.when(F.col("variant") == name, run))
            for name in (BASELINE, *variant_names(self._variants))
        }
        return (
            filter_planned_runs(entries, self._variants)
            .groupBy(*SETUP_KEY)
            .agg(
                F.array(*latest_by_variant.values()).alias("cells"),
                latest_by_variant[BASELINE]["total_s"].alias("baseline_s"),
            )
            .select(*SETUP_KEY, "baseline_s", F.inline(F.array_compact("cells")))
            .withColumn("speedup", speedup())
        )


class LiveStepTimes(LiveTable):
    """Duration and heap usage per step in hourly windows. Late samples update their window."""

    inputs = ("step_samples",)
    schema = make_struct_type(
        window_start=TIMESTAMP,
        step=STRING,
        n_samples=LONG,
        mean_s=DOUBLE,
        max_s=DOUBLE,
        max_ram_mb=DOUBLE,
    )
    key = ("window_start", "step")

    def track(self, samples: DataFrame) -> DataFrame:
        window_start = period_start(F.col("ended_at"), SECONDS_PER_HOUR)
        return (
            deduplicate_readings(samples)
            .groupBy(window_start.alias("window_start"), "step")
            .agg(
                F.count("*").alias("n_samples"),
                (F.avg(step_duration_micros()) / MICROS_PER_SECOND).alias("mean_s"),
                (F.max(step_duration_micros()) / MICROS_PER_SECOND).alias("max_s"),
                (F.max(used_heap_bytes()) / MIB).alias("max_ram_mb"),
            )
        )


class LiveUnfinishedRuns(LiveTable):
    """Runs that have not reached the final step, with the latest step of each."""

    inputs = ("step_samples",)
    schema = make_struct_type(
        run_id=LONG,
        experiment=STRING,
        n_steps=INT,
        last_step=STRING,
        last_seen_at=TIMESTAMP,
    )
    key = ("run_id",)

    def track(self, samples: DataFrame) -> DataFrame:
        latest_sample = F.max(F.struct("ended_at", "step"))
        return samples.groupBy("run_id").agg(
            F.min("experiment").alias("experiment"),
            F.size(F.collect_set("step")).alias("n_steps"),
            latest_sample["step"].alias("last_step"),
            latest_sample["ended_at"].alias("last_seen_at"),
            F.bool_or(F.col("step") == WRITE).alias(TOMBSTONE_COLUMN),
        )
