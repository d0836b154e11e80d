"""Working folders on shared storage, under ``spark.checkpoint.dir``.

Intermediate results are materialized there as Parquet. They survive executor loss, truncate
the lineage, and give the planner accurate size statistics for choosing broadcast joins.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyrun.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "working_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_folder()


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new working folder."""
    folder = f"{get_checkpoint_folder(spark)}/tallyrun/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(
    df: DataFrame, prefix: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it can be reused without recomputation.

    The result is bound to ``read_session``, which defaults to the session of ``df``.
    """
    folder = new_working_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the working folders created inside the block on exit.

    DataFrames that depend on them become invalid, so write or collect those inside the block.
    Folders created outside any scope are kept, as DataFrames returned to callers still read them.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


@cache
def _get_local_temp_folder() -> str:
    """Return the temporary folder shared by this process's local sessions and deleted at exit."""
    folder = tempfile.mkdtemp(prefix="tallyrun-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
