"""Aggregate the metric samples emitted after each step into run log entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.functions.checkpoints import highest_heap
from tallyrun.functions.numbers import divide_rounded
from tallyrun.functions.times import micros_between
from tallyrun.plans.steps import WRITE
from tallyrun.schemas import (
    CHECKPOINTS_TYPE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    make_struct_type,
)
from tallyrun.session import MIB
from tallyrun.sources.versioned import VersionedTable

RECORDED_RUN_SCHEMA = make_struct_type(
    run_id=LONG,
    experiment=STRING,
    saved_at=TIMESTAMP,
    total_s=DOUBLE,
    peak_ram_mb=DOUBLE,
    checkpoints=CHECKPOINTS_TYPE,
)


def deduplicate_readings(samples_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of samples by run and step, no matter how late duplicates arrive."""
    return samples_df.dropDuplicates(["run_id", "step"])


def step_duration_micros() -> Column:
    """Return a sample's step duration in microseconds; negative if the clock moved backwards."""
    return micros_between(F.col("started_at"), F.col("ended_at"))


def used_heap_bytes() -> Column:
    """Return a sample's heap usage in bytes, or null if total or free heap is missing."""
    return F.col("heap_total_bytes") - F.col("heap_free_bytes")


def aggregate_finished_runs(samples_df: DataFrame) -> DataFrame:
    """Return one entry per run that reached its final step, with per-step duration and heap usage."""
    metrics = F.struct(
        _to_seconds(step_duration_micros()).alias("elapsed_s"),
        (divide_rounded(used_heap_bytes() * 10, MIB) / 10).alias("ram_mb"),
    )
    steps = F.sort_array(F.collect_set(F.struct("step", metrics)))
    return (
        samples_df.groupBy("run_id")
        .agg(
            F.min("experiment").alias("experiment"),
            F.max("ended_at").alias("saved_at"),
            _to_seconds(micros_between(F.min("started_at"), F.max("ended_at"))).alias(
                "total_s"
            ),
            F.map_from_entries(steps).alias("checkpoints"),
        )
        .filter(F.map_contains_key("checkpoints", WRITE))
        .withColumn("peak_ram_mb", highest_heap())
    )


def record_runs(spark: SparkSession, samples_df: DataFrame, folder: str) -> DataFrame:
    """Upsert one entry per finished run into the table under ``folder`` and return the full table.

    Only new and changed entries are written.
    """
    table = VersionedTable(spark, folder, RECORDED_RUN_SCHEMA, key=["run_id"])
    entries_df = aggregate_finished_runs(samples_df)
    if table.last_version() >= 0:
        content_hash = F.xxhash64(
            F.to_json(F.struct(RECORDED_RUN_SCHEMA.fieldNames())), "saved_at"
        )
        stored_df = table.read().select("run_id", content_hash.alias("content"))
        entries_df = entries_df.withColumn("content", content_hash).join(
            stored_df, stored_df.columns, "anti"
        )
    table.apply(entries_df)
    return table.read()


def _to_seconds(micros: Column) -> Column:
    return divide_rounded(micros, 1000) / 1000
