"""Replay a stored table to a streaming job in arrival order, for backfills and test runs."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, unix_micros

from milepost.folders import Folder
from milepost.functions.numbers import floor_divide
from milepost.scratch import create_scratch_dir
from milepost.sources.streams import Channel

MIN_SLICES = 2
ROWS_PER_SLICE = 200_000_000


class Replay:
    """Partitions a table into time slices and releases them to ``stream`` one at a time.

    The table is copied once, without a shuffle. ``slice_fn`` maps a timestamp to a zero-based
    slice index; out-of-range indexes are clamped to the first or last slice.
    """

    def __init__(
        self,
        table: DataFrame,
        time_col: str,
        slice_fn: Callable[[Column], Column],
        slices: int,
    ):
        self._table = table
        self._slice_of = slice_fn
        self._slices = slices
        self._released = 0
        self._companions: list[Replay] = []
        self._folder = Folder(
            table.sparkSession, create_scratch_dir(table.sparkSession, "replay")
        )
        self._inbox = f"{self._folder.path}/inbox"
        slice_index = greatest(lit(0), least(slice_fn(col(time_col)), lit(slices - 1)))
        writer = table.withColumn("slice", slice_index).write.partitionBy("slice")
        writer.parquet(f"{self._folder.path}/held")
        self._folder.create("inbox")
        self.stream = Channel.folder(self._inbox).read(
            table.sparkSession, table.schema.toDDL()
        )

    @classmethod
    def evenly(
        cls, table: DataFrame, time_col: str, slices: int = MIN_SLICES
    ) -> "Replay":
        """Split the table into ``slices`` equal time intervals, or more if the table is large."""
        micros = unix_micros(time_col)
        start, end, row_count = table.agg(
            F.min(micros), F.max(micros), count("*")
        ).first()
        if not row_count:
            return cls(table, time_col, lambda ts: lit(0), 0)
        slices = max(slices, math.ceil(row_count / ROWS_PER_SLICE))
        width = (end - start) // slices + 1
        return cls(
            table,
            time_col,
            lambda ts: floor_divide(unix_micros(ts) - start, width),
            slices,
        )

    @classmethod
    def cut_at(
        cls, table: DataFrame, time_col: str, boundaries: Sequence[datetime]
    ) -> "Replay":
        """Start a new slice at each boundary timestamp."""

        def get_slice_index(ts: Column) -> Column:
            return sum(
                [(ts >= lit(boundary)).cast("int") for boundary in boundaries], lit(0)
            )

        return cls(table, time_col, get_slice_index, len(boundaries) + 1)

    def alongside(self, table: DataFrame, time_col: str) -> "Replay":
        """Replay another table with the same slice boundaries.

        Each of its slices is released just before the corresponding slice of this replay.
        """
        self._companions.append(Replay(table, time_col, self._slice_of, self._slices))
        return self._companions[-1]

    def release(self) -> None:
        """Advance by one slice, moving its files, if any, to the stream's input directory."""
        for linked_replay in self._companions:
            linked_replay.release()
        staged_path = f"held/slice={self._released}"
        if self._folder.exists(staged_path):
            self._folder.rename(staged_path, f"inbox/{self._released}")
        self._released += 1

    def released(self) -> DataFrame:
        """Return the rows released so far as a batch DataFrame."""
        reader = self._table.sparkSession.read.schema(self._table.schema)
        return reader.parquet(self._inbox, recursiveFileLookup=True)

    def __iter__(self) -> Iterator[DataFrame]:
        """Release the remaining slices, yielding the stream after each one."""
        while self._released < self._slices:
            self.release()
            yield self.stream
