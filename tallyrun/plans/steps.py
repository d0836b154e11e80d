"""Step definitions and step timing for the report job."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import Column, SparkSession

from tallyrun.functions.plumbing import nested_literal
from tallyrun.plans.options import ExecutionOptions
from tallyrun.session import MIB

logger = logging.getLogger(__name__)

# Step names as recorded in run logs, in execution order (which differs from alphabetical order).
STEPS = (
    "1_load",
    "2_features",
    "2_cache_prefilter",
    "3_filter",
    "3_cache",
    "4_join",
    "5_groupby",
    "6_window_rank",
    "7_write",
)
LOAD, FEATURES, CACHE_PREFILTER, FILTER, CACHE, JOIN, GROUP, RANK, WRITE = STEPS

# The optional step added by each cache option. All other steps are required in every run.
CACHE_STEPS = {"cache": CACHE, "cache_prefilter": CACHE_PREFILTER}
REQUIRED_STEPS = tuple(step for step in STEPS if step not in CACHE_STEPS.values())


def step_order(step: Column) -> Column:
    """Map a step name to its zero-based execution order, or null if the name is unknown."""
    return nested_literal(
        {name: index for index, name in enumerate(STEPS)}, "map<string,int>"
    )[step]


class RunTimer:
    """Records per-step duration and heap usage for one run. Timing starts on construction.

    Heap usage is sampled from the driver JVM after each step and includes uncollected garbage. In
    local mode that JVM also runs the tasks; on a cluster, executor heaps are not included.
    """

    def __init__(self, spark: SparkSession):
        self._runtime = spark._jvm.java.lang.Runtime.getRuntime()
        self._readings: dict[str, dict[str, float]] = {}
        self._started = time.monotonic()

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record the duration of the ``with`` block and the heap usage after it."""
        start_time = time.monotonic()
        yield
        elapsed_s = time.monotonic() - start_time
        heap_bytes = self._runtime.totalMemory() - self._runtime.freeMemory()
        heap_mb = round(heap_bytes / MIB, 1)
        self._readings[name] = {"elapsed_s": round(elapsed_s, 3), "ram_mb": heap_mb}
        logger.info(
            "%s took %.2f s and left %.1f MB of heap in use", name, elapsed_s, heap_mb
        )

    def entry(self, label: str, options: ExecutionOptions) -> dict[str, Any]:
        """Build the log entry for a run ending now. The total includes time between steps."""
        heap_samples = [metrics["ram_mb"] for metrics in self._readings.values()]
        return {
            "experiment": label,
            "timestamp": datetime.now().isoformat(timespec="microseconds"),
            "total_s": round(time.monotonic() - self._started, 3),
            "peak_ram_mb": max(heap_samples, default=None),
            "opts": asdict(options),
            "checkpoints": dict(self._readings),
        }
