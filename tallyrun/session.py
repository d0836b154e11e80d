"""Helpers for creating Spark sessions and choosing parallelism based on input size.

Library code never modifies the caller's session. A job that needs different settings runs in a
cloned session, which shares the executors but has its own configuration.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

MIB = 1 << 20

# Use all cores once each gets about MIN_TASK_BYTES of input. Use more tasks than cores only
# when tasks would otherwise exceed TARGET_TASK_BYTES.
MIN_TASK_BYTES = MIB // 2
TARGET_TASK_BYTES = 32 * MIB

# An isolated session has its own class loader, which forces executors to recompile generated code.
_SHARED_CODEGEN_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Recording the Python call site of every column triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **_SHARED_CODEGEN_SETTINGS,
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        **_SHARED_CODEGEN_SETTINGS,
        **settings,
    }.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for stored data, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative means never."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Check whether adaptive query execution (AQE) splits skewed join partitions."""
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Choose a partition count for the input size, capped at the session's shuffle partitions.

    Intended for streaming state, which AQE cannot repartition.
    """
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(
        ceil(input_bytes / TARGET_TASK_BYTES),
        min(cores, ceil(input_bytes / MIN_TASK_BYTES)),
    )
    return max(1, min(get_shuffle_partitions(spark), target_partitions))
