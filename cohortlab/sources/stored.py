"""Parquet tables with atomic, versioned commits for incremental and streaming jobs.

Each commit is a new directory that becomes visible once Spark writes its ``_SUCCESS`` marker.
Committed files are immutable, so a failure mid-commit leaves the table unchanged, and recommitting
the latest version is a no-op. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from cohortlab.sources.files import (
    MARK_SUCCESS_SETTING,
    glob_paths,
    remove_owned_folder,
)
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return _next_version(self._commits())

    def _commits(self, before: int | None = None) -> list[_Commit]:
        commits = []
        for marker in glob_paths(self._spark, f"{self._path}/*-*-*/_SUCCESS"):
            commit_dir = marker.split("/")[-2]
            version, kind, _ = commit_dir.split("-")
            commits.append(_Commit(int(version), kind, f"{self._path}/{commit_dir}"))
        return [
            commit for commit in commits if before is None or commit.version < before
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        path = f"{self._path}/{version:012d}-{kind}-{uuid4().hex}"
        df.write.option(MARK_SUCCESS_SETTING, True).parquet(path)
        return path

    def _scan(self, commits: Sequence[_Commit], schema: str) -> DataFrame:
        if not commits:
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )


def _next_version(commits: Sequence[_Commit]) -> int:
    return commits[-1].version + 1 if commits else 0


def _is_new_version(version: int, commits: Sequence[_Commit]) -> bool:
    """Return whether ``version`` is newer than the latest commit.

    Only the latest version can be replayed. An older one raises, as the writer is out of sync.
    """
    latest_version = _next_version(commits) - 1
    if version < latest_version:
        raise ValueError(
            f"version {version} is older than the commit {commits[-1].path}"
        )
    return version > latest_version


class AppendTable(_CommittedTable):
    """An append-only table.

    The commit history is unbounded, so the writer caches its last successful commit.
    """

    _last: Sequence[_Commit] = ()

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as ``version``, unless that version is already committed."""
        commits, self._last = self._last or self._commits(), ()
        if _is_new_version(version, commits):
            path = self._write(df.select(*self._columns), version, "rows")
            self._last = [_Commit(version, "rows", path)]

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self._commits(), self._schema)


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per non-null key.

    A commit stores only the changed rows, which readers merge with the latest snapshot. The table
    is compacted into a full snapshot every ``snapshot_every`` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._written_here: set[str] = set()

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already exists."""
        if not self._commits():
            self.replace(df, version=0)

    def upsert(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> bool:
        """Insert, update or delete rows by key; return False if ``version`` is already committed."""
        commits = self._commits()
        if not _is_new_version(version, commits):
            return False
        is_removed = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        changes_df = df.select(*self._columns, is_removed.alias("_removed"))
        if not commits:
            self.replace(changes_df.where("not _removed"), version)
        elif len(_commits_since_snapshot(commits)) < self._snapshot_every:
            self._written_here.add(self._write(changes_df, version, _CHANGES))
        else:
            self.replace(self._overlay(self.read(), materialize(changes_df)), version)
        return True

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``, unless ``version`` is already committed."""
        if _is_new_version(version, self._commits()):
            self._written_here.add(
                self._write(df.select(*self._columns), version, _SNAPSHOT)
            )
            for path in self._written_here.intersection(self.superseded()):
                remove_owned_folder(self._spark, path)
                self._written_here.remove(path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        commits = _commits_since_snapshot(self._commits(before))
        snapshot_df = self._scan(commits[:1], self._schema)
        deltas = commits[1:]
        return (
            self._overlay(snapshot_df, self._latest(deltas)) if deltas else snapshot_df
        )

    def superseded(self) -> list[str]:
        """Return the commit paths not needed to read the table or replay the latest version.

        A writer deletes only the commits it created. The directory's owner may delete the rest.
        """
        prior = self._commits()[:-1]
        return [
            commit.path
            for commit in prior[: len(prior) - len(_commits_since_snapshot(prior))]
        ]

    def _latest(self, commits: Sequence[_Commit]) -> DataFrame:
        commit_dfs = (
            self._scan([commit], f"{self._schema}, _removed boolean")
            for commit in commits
        )
        ranked_dfs = (
            df.withColumn("_rank", lit(rank)) for rank, df in enumerate(commit_dfs)
        )
        latest = max_by(struct(*self._columns, "_removed"), "_rank").alias("latest")
        by_key = reduce(DataFrame.unionByName, ranked_dfs).groupBy(*self._keys)
        return by_key.agg(latest).select("latest.*")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.where("not _removed").drop("_removed")
        return upserts_df.unionByName(base_df.join(changes_df, self._keys, "left_anti"))


def _commits_since_snapshot(commits: Sequence[_Commit]) -> Sequence[_Commit]:
    snapshot_indices = (
        index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
    )
    return commits[max(snapshot_indices, default=0) :]
