"""Fault injection helpers for testing recovery from job failures and data loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tallyrun.sources import files


@contextmanager
def stopped_before_commit(table: str, version: int) -> Iterator[None]:
    """Inject a failure between writing and committing a table version; assert the block raises."""
    original_write_text = files.write_text

    def fail_on_commit(spark, path, text):
        if f"/{table}/_commits/{version}." in path:
            raise OSError("stopped by the test")
        original_write_text(spark, path, text)

    with patch.object(files, "write_text", fail_on_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def simulate_executor_data_loss(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle outputs and removing cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
