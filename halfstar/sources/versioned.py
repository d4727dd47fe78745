"""Versioned Parquet tables that are updated in batches and stay readable during writes.

Each version is written to a new folder and committed by an empty marker file named after it. Writes are
therefore atomic and idempotent: an interrupted write leaves the table unchanged, and a replayed version
is ignored. Concurrent writers are not supported.

When a table has many folders, the newest are compacted into one, starting from the oldest folder that is
no larger than all later ones combined. A row is thus rewritten a logarithmic number of times, and small
appends never rewrite a large table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import files

# Folders written by this run, keyed by path. Only these are eligible for cleanup.
_written_folders: dict[str, files.OwnedFolder] = {}


class _Commit(NamedTuple):
    """A committed folder covering ``n_versions`` consecutive versions, ending at ``version``."""

    version: int
    n_versions: int
    is_whole: bool
    folder: str

    @classmethod
    def parse(cls, folder: str) -> _Commit:
        version, commit_type, _ = folder.split("-")
        n_versions = {"whole": int(version) + 1, "added": 1}.get(commit_type) or int(
            commit_type.removeprefix("merged")
        )
        return cls(int(version), n_versions, commit_type == "whole", folder)

    @property
    def first(self) -> int:
        return self.version - self.n_versions + 1


class VersionedTable:
    """A table with versioned appends and overwrites. An instance sees the snapshot it opened plus its own writes."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, compact_every: int = 16
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._compact_every = compact_every
        self._commits = sorted(
            map(_Commit.parse, files.list_names(spark, f"{folder}/_commits"))
        )

    @property
    def next_version(self) -> int:
        """The lowest version that can still be committed; 0 for a new table."""
        return self._commits[-1].version + 1 if self._commits else 0

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._combined(self._live())

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows to the table."""
        if version >= self.next_version:
            self._commit(df, version, "added" if self._commits else "whole")
            if len(self._live()) >= self._compact_every:
                self._compact()

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with the given rows."""
        if version >= self.next_version:
            self._supersede(df, version, "whole")

    def superseded(self) -> list[str]:
        """Return the paths of obsolete markers and folders, which can be deleted once old readers have finished.

        A run cleans up its own obsolete commits automatically, but never those of an earlier run.
        """
        obsolete_commits = sorted(set(self._commits) - set(self._live()))
        return [
            path
            for commit in obsolete_commits
            for path in (f"{self._folder}/_commits/{commit.folder}", self._path(commit))
        ]

    def _live(self) -> list[_Commit]:
        """Return the minimal list of commits that covers every version."""
        live_commits: list[_Commit] = []
        for commit in reversed(self._commits):
            if not live_commits or commit.version < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def _path(self, commit: _Commit) -> str:
        return f"{self._folder}/{commit.folder}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, commits))

    def _combined(self, commits: Sequence[_Commit]) -> DataFrame:
        """Merge consecutive commits into a single DataFrame."""
        return self._scan(commits)

    def _compact(self) -> None:
        live_commits = self._live()
        sizes = [
            files.total_size(self._spark, self._path(commit)) for commit in live_commits
        ]
        start = next(
            (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if start is not None:
            commit_type = (
                f"merged{self.next_version - live_commits[start].first}"
                if start
                else "whole"
            )
            self._supersede(
                self._combined(live_commits[start:]),
                live_commits[-1].version,
                commit_type,
            )

    def _supersede(self, df: DataFrame, version: int, commit_type: str) -> None:
        """Commit ``df``, retain the previous snapshot for active readers, and delete this run's older commits."""
        previous_snapshot = self._live()
        self._commit(df, version, commit_type)
        for commit in self._commits[:-1]:
            if (
                commit not in previous_snapshot
                and self._path(commit) in _written_folders
            ):
                _written_folders.pop(self._path(commit)).remove()
                self._commits.remove(commit)

    def _commit(self, df: DataFrame, version: int, commit_type: str) -> None:
        folder = files.OwnedFolder(
            self._spark, self._folder, f"{version:010d}-{commit_type}"
        )
        df.write.mode("append").parquet(folder.path)
        folder.mark_in(f"{self._folder}/_commits")
        self._commits.append(_Commit.parse(folder.name))
        _written_folders[folder.path] = folder


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key: the upserted row with the highest ``precedence`` values.

    The columns in ``summed`` are instead summed over all rows upserted for the key. An upsert writes
    only the incoming rows, which are merged with the existing data at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str],
        summed: Sequence[str] = (),
        compact_every: int = 16,
    ):
        super().__init__(spark, folder, schema, compact_every)
        self._key = list(key)
        self._precedence = list(precedence)
        self._summed = list(summed)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows. The result does not depend on their order or on how they are batched."""
        self.append(self._winners(df.select(*self._scan([]).columns)), version)

    def _combined(self, commits: Sequence[_Commit]) -> DataFrame:
        """Merge updates into the base commit. Only updated keys are aggregated; the other rows are just filtered."""
        base_df = self._scan(commits[:1])
        updates_df = self._scan(commits[1:])
        if len(commits) < 2:
            return base_df
        updated_keys = updates_df.select(*self._key).distinct()
        candidates_df = base_df.join(updated_keys, self._key, "left_semi").unionByName(
            updates_df
        )
        return (
            base_df.join(updated_keys, self._key, "left_anti")
            .unionByName(self._winners(candidates_df))
            .select(*base_df.columns)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in df.columns
            if name not in self._key + self._precedence + self._summed
        ]
        sum_exprs = (F.sum(name).alias(name) for name in self._summed)
        merged_df = df.groupBy(*self._key).agg(
            F.max(F.struct(*self._precedence, *value_columns)).alias("best"), *sum_exprs
        )
        return merged_df.select(*self._key, "best.*", *self._summed).select(*df.columns)
