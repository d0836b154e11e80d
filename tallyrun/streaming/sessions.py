"""Sessionization of each cluster's step samples, with a ten-minute inactivity gap.

Spark's ``session_window`` either needs a watermark, which drops late samples, or rewrites every
session in every batch. It also sorts a whole cluster in one task. This module instead buckets time
into slots as long as the gap. Samples in one slot always share a session, so they are
pre-aggregated per slot and run, and a session is a sequence of slots. A micro-batch recomputes
only the sessions adjacent to its slots.

Sessions and slot activity are stored by day and cluster, with each session replicated to every day
within one gap of it. A micro-batch therefore reads only the affected days and clusters, however
late a sample arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrun.functions.labels import split_label
from tallyrun.functions.times import MICROS_PER_SECOND, micros_between, period_number
from tallyrun.operators.joins import lookup_join
from tallyrun.plans.steps import WRITE
from tallyrun.runs.samples import deduplicate_readings
from tallyrun.schemas import LONG, STRING, TIMESTAMP, make_struct_type
from tallyrun.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from tallyrun.sources.workspace import materialize, scratch_scope
from tallyrun.streaming.live_table import LiveTable

SESSION_GAP_S = 600

_SLOTS_PER_DAY = 24 * 3600 // SESSION_GAP_S
_SLOT_KEY = ("cluster", "slot")
_DAY_KEY = ("day", "cluster")
_SLOT_ACTIVITY_SCHEMA = make_struct_type(
    day=LONG,
    cluster=STRING,
    slot=LONG,
    run_id=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_samples=LONG,
    n_finished=LONG,
)


class LiveBenchmarkSessions(LiveTable):
    """Benchmark sessions per cluster. A late sample may extend a session or merge two."""

    inputs = ("step_samples",)
    schema = make_struct_type(
        day=LONG,
        cluster=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        n_samples=LONG,
        n_runs=LONG,
        n_finished=LONG,
    )
    key = (*_DAY_KEY, "first_at")
    sort_by = _DAY_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._visits = VersionedTable(
            spark, f"{folder}/visits", _SLOT_ACTIVITY_SCHEMA, sort_by=_DAY_KEY
        )

    def read(self) -> DataFrame:
        """Return one row per session, excluding the copies stored under other days."""
        return (
            self.table.read()
            .filter(F.col("day") == _day_number(_slot_number("first_at")))
            .drop("day")
        )

    def track(self, samples: DataFrame) -> DataFrame:
        cluster = split_label()["cluster"].alias("cluster")
        cluster_samples = samples.select("run_id", "step", "ended_at", cluster)
        return deduplicate_readings(
            cluster_samples.filter(F.col("cluster").isNotNull())
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._visits.apply(_aggregate_slot_activity(batch_df), batch_id)
        new_activity = self._visits.read_version(batch_id)
        with scratch_scope(self.table.spark):
            candidate_sessions = (
                _on_days_of(new_activity, self.table.read()).drop("day").distinct()
            )
            slots = materialize(
                _find_changed_slots(candidate_sessions, new_activity), "changed-slots"
            )
            upserts = _aggregate_sessions(
                _on_days_of(slots, self._visits.read()), slots
            )
            tombstones = slots.select(
                "cluster", "replaces.*", F.lit(True).alias(TOMBSTONE_COLUMN)
            ).dropna()
            changes = upserts.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
                tombstones, True
            )
            days = F.sequence(
                _day_number(_slot_number("first_at") - 1),
                _day_number(_slot_number("last_at") + 1),
            )
            self.table.apply(changes.withColumn("day", F.explode(days)), batch_id)


def _slot_number(timestamp_column: str) -> Column:
    return period_number(F.col(timestamp_column), SESSION_GAP_S)


def _day_number(slot: Column) -> Column:
    return F.floor(slot / _SLOTS_PER_DAY)


def _on_days_of(touched: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``stored`` to the (day, cluster) keys in ``touched``.

    The days are collected as literals to enable predicate pushdown.
    """
    days = [row.day for row in touched.select("day").distinct().collect()]
    affected_keys = touched.select(*_DAY_KEY).distinct()
    return stored.filter(F.col("day").isin(days)).join(
        affected_keys, list(_DAY_KEY), "semi"
    )


def _aggregate_slot_activity(samples: DataFrame) -> DataFrame:
    """Aggregate samples per cluster, slot and run."""
    slot = _slot_number("ended_at")
    bucketed_samples = samples.withColumns({"slot": slot, "day": _day_number(slot)})
    return bucketed_samples.groupBy(*_DAY_KEY, "slot", "run_id").agg(
        F.min("ended_at").alias("first_at"),
        F.max("ended_at").alias("last_at"),
        F.count("*").alias("n_samples"),
        F.count_if(F.col("step") == WRITE).alias("n_finished"),
    )


def _find_changed_slots(sessions: DataFrame, new_activity: DataFrame) -> DataFrame:
    """Return the slots and ``first_at`` of sessions that new activity starts, extends or merges.

    In the first slot of a stored session, ``replaces`` holds its previous start and end times.
    A cluster has at most 144 sessions and 144 slots per day, regardless of its sample count.
    """
    interval_columns = ("cluster", "first_at", "last_at")
    intervals = (
        new_activity.groupBy(*_SLOT_KEY)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .select(*interval_columns, F.lit(True).alias("is_new"))
        .union(sessions.select(*interval_columns, F.lit(False)))
    )
    cluster_window = Window.partitionBy("cluster").orderBy("first_at", "is_new")
    previous_end = F.max("last_at").over(
        cluster_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(previous_end, F.col("first_at"))
    is_session_start = gap_micros.isNull() | (
        gap_micros >= SESSION_GAP_S * MICROS_PER_SECOND
    )
    first_slot = _slot_number("first_at")
    last_slot = _slot_number("last_at")
    stored_bounds = F.when(
        ~F.col("is_new") & (F.col("slot") == first_slot),
        F.struct("first_at", "last_at"),
    )
    return (
        intervals.withColumn("beginning", F.when(is_session_start, F.col("first_at")))
        .withColumn("session", F.max("beginning").over(cluster_window))
        .withColumn(
            "is_changed", F.max("is_new").over(Window.partitionBy("cluster", "session"))
        )
        .filter("is_changed")
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .groupBy(*_SLOT_KEY, _day_number(F.col("slot")).alias("day"))
        .agg(F.max("session").alias("first_at"), F.max(stored_bounds).alias("replaces"))
    )


def _aggregate_sessions(activity: DataFrame, slots: DataFrame) -> DataFrame:
    """Aggregate the activity in the given slots into sessions."""
    return (
        lookup_join(activity.drop("first_at", "day"), slots, _SLOT_KEY, "inner")
        .groupBy("cluster", "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("n_samples").alias("n_samples"),
            F.count_distinct("run_id").alias("n_runs"),
            F.sum("n_finished").alias("n_finished"),
        )
    )
