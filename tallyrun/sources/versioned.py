"""A versioned Parquet table with exactly-once batch updates.

Each write goes to a new folder under ``version=N`` and becomes visible only once its commit marker
exists in ``_commits``. An interrupted job therefore leaves the table unchanged, and a replayed
batch is detected by its version number. Updates are merge-on-read: only changed rows are written,
reads select the latest row per key, and changes are periodically compacted into a new snapshot.
A table without a key is append-only and uses tiered compaction instead, so write amplification and
the number of folders per read grow only logarithmically with the number of versions.

A table supports one writer at a time. A writer that detects a concurrent commit does not commit.
"""

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyrun.operators.newest import get_latest_per_key
from tallyrun.schemas import BOOLEAN, LONG
from tallyrun.sources import files
from tallyrun.sources.tables import create_literal_table

TOMBSTONE_COLUMN = "is_removed"
COMPACTION_THRESHOLD = 16


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table while this one was writing."""


class _Commit(NamedTuple):
    """A single write: ``changes``, ``fromN`` (compacts versions N onward) or a full ``snapshot``.

    Commits sort in the order they apply: a compaction follows the changes of the same version.
    """

    version: int
    kind: str
    attempt: str

    @property
    def replaces_from(self) -> int:
        """The first version whose earlier commits are superseded by this commit."""
        if self.kind == "changes":
            return self.version + 1
        return 0 if self.kind == "snapshot" else int(self.kind.removeprefix("from"))

    @property
    def marker(self) -> str:
        return f"_commits/{self.version}.{self.kind}.{self.attempt}"

    @property
    def folder(self) -> str:
        return f"version={self.version}/attempt={self.kind}-{self.attempt}"


class VersionedTable:
    """A persisted table with atomic, idempotent updates.

    Without a ``key``, changes are appended. With one, each change upserts the row with its key, or
    deletes it if ``TOMBSTONE_COLUMN`` is true. ``precedence`` lists columns that take priority over
    write order: the row with the highest values is kept, regardless of when it was written. Files
    are sorted by ``sort_by``, so filters on those columns can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.precedence = precedence
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.fold_after = max(2, fold_after)
        self._written_here: list[_Commit] = []

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    def last_note(self) -> str | None:
        """Return the note stored with the latest commit, if any."""
        commits = self._commits()
        return (
            files.read_text(self.spark, f"{self.path}/{commits[-1].marker}")
            if commits
            else None
        )

    def folders(self) -> list[str]:
        """Return the data folders of the active commits."""
        return list(map(self._folder, _get_active_commits(self._commits())))

    def read(
        self, before: int | None = None, skipping: Collection[str] = ()
    ) -> DataFrame:
        """Read the table, optionally ``before`` a version or without the ``skipping`` folders."""
        commits = _get_active_commits(
            [c for c in self._commits() if before is None or c.version < before]
        )
        commits = [commit for commit in commits if self._folder(commit) not in skipping]
        df = self._scan(commits)
        if self.key and len(commits) > 1:
            # Within a version, an upsert takes priority over a tombstone for the same key.
            df = get_latest_per_key(
                df, self.key, [*self.precedence, "version", ~F.col(TOMBSTONE_COLUMN)]
            )
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(*self.schema.fieldNames())

    def changes(self, version: int) -> DataFrame:
        """Return the changes applied in a recent version, including ``TOMBSTONE_COLUMN``."""
        change_commits = [
            commit for commit in self._commits() if commit[:2] == (version, "changes")
        ]
        return self._scan(change_commits).select(
            *self.schema.fieldNames(), TOMBSTONE_COLUMN
        )

    def read_version(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in a recent version."""
        return (
            self.changes(version)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def apply(
        self, changes: DataFrame, version: int | None = None, note: str = ""
    ) -> bool:
        """Commit changes as ``version`` (default: next). Return False if already committed."""
        if not self._write(changes, version, "changes", note):
            return False
        active_commits = _get_active_commits(self._commits())
        last_version, tier_size = active_commits[-1].version, 1
        while (last_version + 1) % (tier_size * self.fold_after) == 0:
            tier_size *= self.fold_after
        if self.key and len(active_commits) > self.fold_after:
            self._commit(self.read(), last_version, "snapshot", note)
        elif not self.key and tier_size > 1:
            df = self._scan(
                [
                    commit
                    for commit in active_commits
                    if commit.version > last_version - tier_size
                ]
            )
            self._commit(df, last_version, f"from{last_version + 1 - tier_size}", note)
        return True

    def replace(
        self, rows: DataFrame, version: int | None = None, note: str = ""
    ) -> bool:
        """Overwrite the table with ``rows`` as ``version``. Return False if already committed."""
        return self._write(rows, version, "snapshot", note)

    def _write(
        self, rows: DataFrame, version: int | None, kind: str, note: str
    ) -> bool:
        last_version = self.last_version()
        if version is not None and version <= last_version:
            return False
        self._commit(rows, last_version + 1 if version is None else version, kind, note)
        return True

    def _commit(self, rows: DataFrame, version: int, kind: str, note: str) -> None:
        commit = _Commit(version, kind, uuid.uuid4().hex)
        expected_commits = self._commits()
        is_tombstone = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in rows.columns
            else F.lit(False)
        )
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        output_df = rows.select(*columns, is_tombstone.alias(TOMBSTONE_COLUMN))
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        output_df.write.parquet(
            self._folder(commit), partitionBy=list(self.partition_by)
        )
        if self._commits() != expected_commits:
            raise ConcurrentWriteError(f"{self.path} was changed by another job.")
        files.write_text(self.spark, f"{self.path}/{commit.marker}", note)
        self._written_here.append(commit)
        if commit.kind != "changes":
            self._drop_superseded()

    def _drop_superseded(self) -> None:
        """Delete this instance's commits that were already superseded before its latest commit.

        Those superseded by the latest commit are retained, as readers may still be using them.
        """
        previous_commits = self._written_here[:-1]
        for commit in sorted(
            set(previous_commits) - set(_get_active_commits(previous_commits))
        ):
            self._written_here.remove(commit)
            for name in (commit.marker, commit.folder):
                file_system, hadoop_path = files.resolve_hadoop_path(
                    self.spark, f"{self.path}/{name}"
                )
                file_system.delete(hadoop_path, True)

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, f"{self.path}/_commits")
        parts = (name.split(".") for name in names if not name.startswith("."))
        return sorted(
            _Commit(int(version), kind, attempt) for version, kind, attempt in parts
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(TOMBSTONE_COLUMN, BOOLEAN),
                StructField("version", LONG),
            ]
        )
        if not commits:
            return create_literal_table(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).drop("attempt")


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that no later commit supersedes. The input must be sorted."""
    active_commits: list[_Commit] = []
    for commit in commits:
        while active_commits and active_commits[-1].version >= commit.replaces_from:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits
