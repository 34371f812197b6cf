"""Merge-on-read upserts and deletes on plain Parquet, using a snapshot and a change log."""

from collections.abc import Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from milepost.operators.joins import lookup_join, union_all
from milepost.operators.ranking import first_per_key
from milepost.sources.commit_log import COMMIT, CommitLog
from milepost.sources.versions import (
    DAY,
    DailyTable,
    Days,
    collect_distinct_days,
    day_partition_filter,
)

DELETED = "deleted"
COMPACTION_THRESHOLD = 30

_BEFORE_ALL_COMMITS = -1
# Minimum size of the changes relative to the affected partitions, to limit write amplification.
_COMPACTION_RATIO = 0.1


class KeyedTable:
    """A table with one row per key, whose upsert cost scales with batch size, not table size.

    Rows are deduplicated by key, keeping the greatest ``version`` columns and breaking ties by
    latest commit. If that row has ``deleted`` set, it is a tombstone and removes the key. Key
    comparison is null-safe. Jobs that store state here read it as of ``before`` the current batch,
    so a replayed batch starts from the same state as its first attempt.

    ``day`` derives the snapshot's partition date from the key, so lookups and compaction access
    only the relevant partitions. Every ``compact_after`` commits, an upsert checks whether
    compaction is due. With ``None``, call ``compact`` explicitly, possibly from another process.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[Column | str] = (),
        compact_after: int | None = COMPACTION_THRESHOLD,
        day: Column | None = None,
    ):
        storage_schema = f"{schema}, {DELETED} BOOLEAN, {DAY} DATE"
        self.changes = CommitLog(spark, f"{path}/changes", storage_schema)
        self.snapshots = DailyTable(spark, f"{path}/snapshots", self.changes.schema)
        self._keys = keys
        self._version = version
        self._compact_after = compact_after
        self._day = day
        self._upserts_to_check = 1
        # Snapshot partitions change only on compaction, so cache the listing until the next one.
        self._parts_before = lru_cache(maxsize=1)(self.snapshots.current_parts)

    def load(self, df: DataFrame) -> None:
        """Initialize the table from rows with unique keys. Missing columns are set to null."""
        self.snapshots.replace_days(self._completed(df), commit=_BEFORE_ALL_COMMITS)

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Upsert rows as the given commit, by default the next. Repeating a commit is a no-op."""
        self.changes.append(self._completed(df), commit)
        self._compact_if_due()

    def read(self, before: int | None = None, days: Days | None = None) -> DataFrame:
        """Read the table, optionally limited to given days or to its state before a commit.

        Only changed keys are deduplicated; unchanged partitions are read directly.
        """
        partitions, commits = self._current(before, days)
        changes = self._changed(commits, days)
        if not partitions:
            return _drop_tombstones(self._winners(changes))
        changed_days = self._days_of(changes) if commits else set()
        dfs = [
            self.snapshots.read_parts(
                [partitions[day] for day in partitions.keys() - changed_days]
            )
        ]
        if changed_days:
            snapshot = self.snapshots.read_parts(
                [partitions[day] for day in partitions.keys() & changed_days]
            )
            changed_keys = changes.select(*self._keys)
            versions = _join_on_keys(snapshot, changed_keys, "semi").unionByName(
                changes
            )
            dfs += [
                _join_on_keys(snapshot, changed_keys, "anti"),
                self._winners(versions),
            ]
        return _drop_tombstones(union_all(dfs))

    def lookup(
        self, keys_df: DataFrame, before: int | None = None, days: Days | None = None
    ) -> DataFrame:
        """Like ``read``, but return only rows that match ``keys_df`` on its (key) columns.

        Only the partitions of the requested keys are read. Pass ``days`` if they cannot be
        derived from those columns.
        """
        partitions, commits = self._current(before, days)
        if days is None and partitions:
            days = self._days_of(keys_df)
        snapshot = self.snapshots.read_parts(
            [path for day, path in partitions.items() if day in days]
        )
        versions = snapshot.unionByName(self._changed(commits, days))
        return _drop_tombstones(self._winners(_join_on_keys(versions, keys_df, "semi")))

    def compact(self, keep_deletions: bool = True) -> None:
        """Rewrite the changed partitions, superseding their older files and the merged changes.

        Tombstones are kept by default, so retrying an older change cannot restore a deleted key.
        """
        partitions, commits = self._current()
        if commits:
            changes = self._changed(commits)
            changed_days = self._days_of(changes)
            snapshot = self.snapshots.read_parts(
                [partitions[day] for day in partitions.keys() & changed_days]
            )
            merged = self._winners(snapshot.unionByName(changes))
            compacted = merged if keep_deletions else merged.where(~_is_deleted())
            self.snapshots.replace_days(compacted, changed_days, commits[-1])

    def superseded(self) -> list[str]:
        """List the directories that are safe to delete: no reader or replayed batch needs them."""
        snapshots = self.snapshots.commits()
        if len(snapshots) < 2:
            return []
        compacted = [
            commit for commit in self.changes.commits() if commit <= snapshots[-2]
        ]
        return [
            *self.snapshots.replaced(snapshots[-1]),
            *map(self.changes.path_of, compacted),
        ]

    def _completed(self, df: DataFrame) -> DataFrame:
        missing_cols = [
            name for name in self.changes.schema.names if name not in df.columns
        ]
        return df.withColumns(
            {**dict.fromkeys(missing_cols, lit(None)), DAY: lit(self._day)}
        )

    def _days_of(self, df: DataFrame) -> Days:
        return {None} if self._day is None else collect_distinct_days(df, self._day)

    def _current(
        self, before: int | None = None, days: Days | None = None
    ) -> tuple[dict[date | None, str], list[int]]:
        """Return the snapshot partition paths by day, and the commits since the last compaction."""
        end = float("inf") if before is None else before
        compactions = [commit for commit in self.snapshots.commits() if commit < end]
        start = max(compactions, default=_BEFORE_ALL_COMMITS)
        partitions = self._parts_before(start + 1) if compactions else {}
        return (
            {
                day: path
                for day, path in partitions.items()
                if days is None or day in days
            },
            [commit for commit in self.changes.commits() if start < commit < end],
        )

    def _changed(self, commits: Sequence[int], days: Days | None = None) -> DataFrame:
        changes = self.changes.read_commits(commits)
        return changes if days is None else changes.where(day_partition_filter(days))

    def _compact_if_due(self) -> None:
        self._upserts_to_check -= 1
        if self._compact_after is None or self._upserts_to_check > 0:
            return
        partitions, commits = self._current()
        self._upserts_to_check = (
            self._compact_after - len(commits) % self._compact_after
        )
        if len(commits) >= self._compact_after:
            recent = commits[-self._compact_after :]
            changed_days = partitions.keys() & self._days_of(self._changed(recent))
            avg_size = self.changes.size(
                f"{COMMIT}={commit}" for commit in recent
            ) / len(recent)
            rewrite_size = self.snapshots.size(partitions[day] for day in changed_days)
            if avg_size * len(commits) >= _COMPACTION_RATIO * rewrite_size:
                self.compact()

    def _winners(self, versions: DataFrame) -> DataFrame:
        newest_first = [desc(name) for name in (*self._version, COMMIT)]
        return first_per_key(versions, self._keys, newest_first)


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, keys_df.distinct(), keys_df.columns, how, match_nulls=True)


def _is_deleted() -> Column:
    return col(DELETED).eqNullSafe(True)


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.where(~_is_deleted()).drop(DELETED, DAY, COMMIT)
