"""Versioned outputs that a rerun replaces in full or by day partition.

A rerun adds a superseding commit and deletes nothing, so a failed run cannot lose data.
``get_current_paths`` lists the active directories for tools that read the files directly.
"""

from collections.abc import Set
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from milepost.sources.commit_log import COMMIT, CommitLog

DAY = "day"
Days = Set[date | None]

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteResult(NamedTuple):
    """The written rows, read back from storage, and the directories holding exactly those rows."""

    rows: DataFrame
    paths: list[str]


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as the latest version of a table, then read that version back."""
    commit_log = CommitLog(df.sparkSession, path, df.schema, file_format)
    commit_log.append(df)
    return commit_log.read_latest()


def get_current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of an output's latest version, per day if it is partitioned.

    Falls back to ``path`` itself if there are no commits.
    """
    table = DailyTable(spark, path, StructType())
    return table.paths() or [*map(table.path_of, table.commits()[-1:])] or [path]


class DailyTable(CommitLog):
    """A Parquet table partitioned by ``day``, in which a write replaces whole partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        super().__init__(spark, path, schema, partition_by=[DAY])

    def replace_days(
        self,
        df: DataFrame,
        overwrite_days: Days = frozenset(),
        commit: int | None = None,
    ) -> None:
        """Replace the partitions present in ``df``, and empty any others in ``overwrite_days``.

        Rebalancing produces few, large files: small partitions share a task, and skewed ones
        are split across several.
        """
        partitions = [f"{DAY}={day or _NULL_PARTITION}" for day in overwrite_days]
        self.append(df.hint("rebalance", DAY), commit, partitions)

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        return self.read_parts(list(self.current_parts().values())).drop(COMMIT)

    def paths(self) -> list[str]:
        """Return the partition directories that ``read`` scans."""
        return [
            f"{self.folder.path}/{subdir}" for subdir in self.current_parts().values()
        ]

    def current_parts(self, before: int | None = None) -> dict[date | None, str]:
        """Map each day to its latest subdirectory, optionally before a given commit."""
        return dict(self._parts(before))

    def replaced(self, before: int | None = None) -> list[str]:
        """List the partition directories superseded so far, or before a given commit."""
        partitions = self._parts(before)
        latest = dict(partitions)
        return [
            f"{self.folder.path}/{subdir}"
            for day, subdir in partitions
            if subdir != latest[day]
        ]

    def _parts(self, before: int | None) -> list[tuple[date | None, str]]:
        """Return the day and subdirectory of every partition version, oldest commit first."""
        partitions = []
        for subdir in self.folder.find(f"{COMMIT}=*/{DAY}=*"):
            commit, day = (name.partition("=")[2] for name in subdir.split("/"))
            if before is None or int(commit) < before:
                partition_date = (
                    None if day == _NULL_PARTITION else date.fromisoformat(day)
                )
                partitions.append((int(commit), subdir, partition_date))
        return [(day, subdir) for _, subdir, day in sorted(partitions)]


def collect_distinct_days(df: DataFrame, day_col: Column) -> Days:
    """Collect the distinct days to the driver; the result size is bounded by the date range."""
    return {day for (day,) in df.select(day_col).distinct().collect()}


def day_partition_filter(days: Days) -> Column:
    """Build a predicate matching the given ``day`` values that can be pushed down to the scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    return expr(
        f"{DAY} IN ({date_literals or 'NULL'}) OR {DAY} IS NULL AND {None in days}"
    )
