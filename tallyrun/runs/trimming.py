"""Compute a robust mean run time per experiment label using iterative sigma clipping.

Trimming only removes the fastest and slowest runs, so Spark aggregates each label into three
exact sums and two bounded lists of tail values, and a task iterates on that summary. If a tail
is exhausted, the label's remaining runs go through another pass. No task needs all of a label's
runs in memory, and one pass is usually enough. Spark completes an interrupted round with a
filter, so each pass covers at least one full round. Labels with too few runs to contain an
outlier skip trimming.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyrun.functions.numbers import to_fixed_point
from tallyrun.operators.joins import lookup_join
from tallyrun.runs.selection import distinct_runs
from tallyrun.schemas import BOOLEAN, DOUBLE, LONG, STRING, make_struct_type
from tallyrun.sources.workspace import materialize

TAIL_LENGTH = 512

_TRIM_RESULT_SCHEMA = make_struct_type(
    experiment=STRING,
    n_runs=LONG,
    n_kept=LONG,
    mean_s=DOUBLE,
    n_rounds=LONG,
    lowest_ms=LONG,
    highest_ms=LONG,
    settled=BOOLEAN,
)


def compute_trimmed_times(
    entries: DataFrame, sigmas: int = 3, tail_length: int = TAIL_LENGTH
) -> DataFrame:
    """Return each label's mean run time after iterative clipping at ``sigmas`` std deviations."""
    times = (
        distinct_runs(entries)
        .groupBy("experiment", to_fixed_point(F.col("total_s"), 1000).alias("ms"))
        .agg(F.count("*").alias("runs"))
    )
    times = materialize(times, "run-times")
    pass_results = [materialize(_init_trim_state(times, sigmas), "untrimmed")]
    while not (unconverged := pass_results[-1].where(~F.col("settled"))).isEmpty():
        remaining = (
            lookup_join(times, unconverged, ["experiment"], "inner")
            .where(F.col("ms").between(F.col("lowest_ms"), F.col("highest_ms")))
            .select(*times.columns)
        )
        times = materialize(remaining, "run-times")
        trimmed = _summaries(times, tail_length).mapInArrow(
            partial(_trim_batches, sigmas=sigmas), _TRIM_RESULT_SCHEMA
        )
        pass_results.append(materialize(trimmed, "trimmed"))
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("experiment")
        .agg(
            F.max("n_runs").alias("n_runs"),
            F.min("n_kept").alias("n_kept"),
            F.min_by("mean_s", "n_kept").alias("mean_s"),
            F.sum("n_rounds").cast("int").alias("n_rounds"),
        )
    )


def _init_trim_state(times: DataFrame, sigmas: int) -> DataFrame:
    """Build each label's initial state, marked converged if it has too few runs for an outlier.

    None of ``n`` values is over ``(n - 1) / sqrt(n)`` sample standard deviations from their mean.
    """
    n, ms = F.sum("runs"), F.col("ms")
    return times.groupBy("experiment").agg(
        n.alias("n_runs"),
        n.alias("n_kept"),
        (F.sum(F.col("runs") * ms.cast("double")) / (n * 1000)).alias("mean_s"),
        F.lit(0).alias("n_rounds"),
        F.min(ms).alias("lowest_ms"),
        F.max(ms).alias("highest_ms"),
        ((n - 1) ** 2 <= sigmas**2 * n).alias("settled"),
    )


def _summaries(times: DataFrame, tail_length: int) -> DataFrame:
    def build_tail(name: str, sort_order: Column) -> DataFrame:
        depth = F.row_number().over(
            Window.partitionBy("experiment").orderBy(sort_order)
        )
        tail_stack = F.sort_array(
            F.collect_list(F.array("depth", "ms", "runs")), asc=False
        )
        return (
            times.withColumn("depth", depth)
            .where(F.col("depth") <= tail_length)
            .groupBy("experiment")
            .agg(tail_stack.alias(name))
        )

    ms = F.col("ms").cast("decimal(19,0)")
    runs = F.col("runs")
    return (
        times.groupBy("experiment")
        .agg(
            F.sum(runs).alias("n"),
            F.sum(runs * ms).alias("total"),
            F.sum(runs * ms * ms).alias("squares"),
        )
        .join(build_tail("fast", F.asc("ms")), "experiment")
        .join(build_tail("slow", F.desc("ms")), "experiment")
    )


def _trim_batches(
    batches: Iterator[pa.RecordBatch], sigmas: int
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_TRIM_RESULT_SCHEMA)
    for batch in batches:
        results = [_trim_label(label, sigmas) for label in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(results, schema)


def _trim_label(label: dict, sigmas: int) -> dict:
    """Trim one label using integer arithmetic until it converges or a tail is exhausted."""
    n = label["n"]
    total = int(label["total"])
    sum_sq = int(label["squares"])
    lower_tail, upper_tail = (
        [(ms, runs) for _, ms, runs in label[key]] for key in ("fast", "slow")
    )
    lower_ms = lower_tail[-1][0]
    upper_ms = upper_tail[-1][0]
    n_rounds = 0
    converged = n == 1
    while lower_tail and upper_tail and not converged:
        # Keep a run if |n * ms - total| is at most n * sigmas sample standard deviations.
        threshold = isqrt(sigmas**2 * n * (n * sum_sq - total**2) // (n - 1))
        lower_ms = max(lower_ms, -((threshold - total) // n))
        upper_ms = min(upper_ms, (total + threshold) // n)
        n_before = n
        for tail in (lower_tail, upper_tail):
            while tail and not lower_ms <= tail[-1][0] <= upper_ms:
                ms, runs = tail.pop()
                n = n - runs
                total = total - runs * ms
                sum_sq = sum_sq - runs * ms**2
        n_rounds += n < n_before
        converged = n in (n_before, 1)
    return {
        "experiment": label["experiment"],
        "n_runs": label["n"],
        "n_kept": n,
        "mean_s": total / (n * 1000),
        "n_rounds": n_rounds,
        "lowest_ms": lower_ms,
        "highest_ms": upper_ms,
        "settled": converged,
    }
