"""Base class for tables maintained from a stream with exactly-once semantics."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyrun.sources import files
from tallyrun.sources.versioned import VersionedTable


class CheckpointMismatchError(RuntimeError):
    """A table does not match its streaming checkpoint, for example because one of them was lost."""


class LiveTable(ABC):
    """A table and its streaming checkpoint, stored together under ``folder``.

    Micro-batch ``n`` is committed as table version ``n``. After a restart, Spark replays the last
    batch with the same ID, so it is either committed then or skipped as a duplicate. Only changed
    rows are written. ``inputs`` lists the source tables whose streams are passed to ``writer``.
    """

    inputs: Sequence[str]
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        layout = {"partition_by": self.partition_by, "sort_by": self.sort_by}
        self.table = VersionedTable(
            spark, f"{folder}/table", self.schema, self.key, **layout
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that maintains the table. The caller sets a trigger and starts it."""
        return (
            self.track(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_once)
        )

    @abstractmethod
    def track(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformation. Its updated rows are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updated rows as version ``batch_id`` of the table."""
        self.table.apply(batch_df, batch_id)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        last_version = self.table.last_version()
        if not self._is_own_stream(last_version) or batch_id - last_version not in (
            0,
            1,
        ):
            raise CheckpointMismatchError(
                f"The checkpoint in {self.folder} is not the one that its table was built with, "
                "so batches would be skipped or counted twice. Restore it, or use a new folder."
            )
        if batch_id > last_version:
            self.store(batch_df, batch_id)
        else:
            # The batch is already committed, but it must be evaluated to advance the state store.
            batch_df.write.save(format="noop", mode="append")

    def _is_own_stream(self, last_version: int) -> bool:
        """Check the query ID against the table's, recording it if the table is empty or has none."""
        spark = self.table.spark
        id_path = f"{self.table.path}/_stream_id"
        query_id = json.loads(
            files.read_text(spark, f"{self.folder}/checkpoint/metadata")
        )["id"]
        if last_version < 0 or not files.exists(spark, id_path):
            files.write_text(spark, id_path, query_id)
        return files.read_text(spark, id_path) == query_id
