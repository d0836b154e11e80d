"""Publish the latest complete upload of each path.

Lines are stored once per upload, and a small pointer table maps each path to its published upload.
That table is updated in a single commit, so each path changes atomically, and a run copies only
newly promoted uploads. Once superseded lines outnumber published ones, they are removed by
compaction, so at most half of the rows that a read scans are stale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.operators.joins import lookup_join
from tallyrun.operators.newest import get_latest_per_key
from tallyrun.schemas import BOOLEAN, LONG, STRING, TABLES, TIMESTAMP, make_struct_type
from tallyrun.sources.versioned import VersionedTable
from tallyrun.sources.workspace import materialize
from tallyrun.uploads.checks import count_loaded_rows
from tallyrun.uploads.lines import is_data_line

UPLOAD_RECENCY_COLUMNS = ("uploaded_at", "upload_id")

_CHECKED_UPLOAD_SCHEMA = make_struct_type(
    target_path=STRING,
    upload_id=LONG,
    uploaded_at=TIMESTAMP,
    declared_rows=LONG,
    loaded_rows=LONG,
    is_whole=BOOLEAN,
)


class PublishedDatasets:
    """Published datasets stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_latest_upload_table(name: str) -> VersionedTable:
            path = f"{folder}/{name}"
            return VersionedTable(
                spark,
                path,
                _CHECKED_UPLOAD_SCHEMA,
                ["target_path"],
                UPLOAD_RECENCY_COLUMNS,
            )

        self._lines = VersionedTable(spark, f"{folder}/lines", TABLES["upload_lines"])
        self._shown = open_latest_upload_table("shown")
        self._attempted = open_latest_upload_table("attempted")

    def publish(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Promote each path's latest complete upload if it is newer than the published one."""
        checked_uploads = materialize(
            uploads.join(count_loaded_rows(lines), "upload_id", "left")
            .fillna(0, ["loaded_rows"])
            .withColumn(
                "is_whole", F.col("declared_rows").eqNullSafe(F.col("loaded_rows"))
            ),
            "checked-uploads",
        )
        published_uploads = self._shown.read()
        latest_uploads = get_latest_per_key(
            checked_uploads.filter("is_whole").unionByName(published_uploads),
            ["target_path"],
            UPLOAD_RECENCY_COLUMNS,
        )
        promoted = materialize(
            latest_uploads.join(published_uploads, "upload_id", "anti"),
            "promoted-uploads",
        )

        # Skip lines already copied by a run that failed before updating the pointer table.
        is_recent = F.col("upload_id") >= promoted.agg(F.min("upload_id")).scalar()
        copied_ids = self._lines.read().filter(is_recent).select("upload_id").distinct()
        ids_to_copy = promoted.select("upload_id").join(copied_ids, "upload_id", "anti")
        self._lines.apply(
            lookup_join(
                lines.filter(is_data_line()), ids_to_copy, ["upload_id"], "semi"
            )
        )
        self._shown.apply(promoted)
        self._attempted.apply(
            get_latest_per_key(checked_uploads, ["target_path"], UPLOAD_RECENCY_COLUMNS)
        )
        n_published_lines = self._shown.read().agg(F.sum("loaded_rows")).first()[0] or 0
        if self._lines.read().count() > 2 * n_published_lines:
            self._lines.replace(self.lines())

    def lines(self) -> DataFrame:
        """Return the published data lines of each path."""
        published_uploads = materialize(
            self._shown.read().select("upload_id", "target_path"), "shown-uploads"
        )
        published_lines = lookup_join(
            self._lines.read(), published_uploads, ["upload_id"], "inner"
        )
        return published_lines.select(
            "target_path", "line_no", "upload_id", "line_text"
        )

    def to_send_again(self) -> DataFrame:
        """Return paths whose latest upload has a row count mismatch, with both counts."""
        return self._attempted.read().filter(~F.col("is_whole")).drop("is_whole")
