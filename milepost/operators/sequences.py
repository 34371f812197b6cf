"""Skew-resistant ordered operations per key: lag/lead, running totals, runs and as-of joins.

A plain window partitioned by plate sends a hot plate's entire history to one task. Here each key's
ordered rows are split into blocks that are processed in parallel, and only the first and last row
of each block are shuffled together to propagate results across block boundaries. The rows per key
in any one task are thus bounded by the block size or by the number of blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    from_json,
    get,
    isnull,
    last,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from milepost.functions.times import SECOND, window_index
from milepost.operators.ranking import can_limit_before_shuffle, top_per_key

_BLOCK_SECONDS = 600
_SECONDS_IN_1970 = 365 * 86_400
_BLOCKS_PER_TASK, _MAX_BLOCKS = 16, 2**16
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, evaluated block by block.

    ``order`` must be unique within a key, and rows with the same ``block`` must be contiguous.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column

    @classmethod
    def over_time(
        cls, keys: Sequence[str], time_col: str, *tiebreakers: str
    ) -> "BlockedWindow":
        """Create a window ordered by a timestamp, then by ``tiebreakers``, in ten-minute blocks.

        This needs no scan of the data, and suits events spread over time, such as passes.
        Timestamps from reset clocks cluster in early 1970, so that year uses one-second blocks.
        """
        second = window_index(time_col, SECOND)
        block_offset = when(second < _SECONDS_IN_1970, 0).otherwise(
            second % _BLOCK_SECONDS
        )
        return cls(keys, (time_col, *tiebreakers), second - block_offset)

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], *order: str
    ) -> "BlockedWindow":
        """Create a window with sampled boundaries, giving similarly sized blocks for any data.

        This costs an extra scan, and suits arrival times, where a burst can share one timestamp.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        depth = min(num_partitions * _BLOCKS_PER_TASK, _MAX_BLOCKS).bit_length() - 1
        boundaries = _sample_sorted_rows(df.select(*keys, *order), 2**depth - 1)

        def bisect(index: Column, step: Column) -> Column:
            is_at_or_after = get(boundaries, index + step - 1) <= struct(*keys, *order)
            return when(is_at_or_after, index + step).otherwise(index)

        # A row's block index is the number of boundaries at or before it, found by binary search.
        steps = lit([2**power for power in reversed(range(depth))])
        return cls(keys, order, F.aggregate(steps, lit(0), bisect))

    def lag(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``value`` from the previous row, or null for the first row of a key."""
        return self._with_neighbour(df, output_col, F.lag(value), "_opens")

    def lead(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``value`` from the next row, or null for the last row of a key."""
        return self._with_neighbour(df, output_col, F.lead(value), "_closes")

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of a non-null value per key, including the current row."""
        return self._with_running(
            df,
            output_col,
            value,
            F.sum,
            lambda prefix, local: coalesce(prefix + local, local),
        )

    def running_last(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the last non-null value per key up to and including this row (forward fill)."""
        return self._with_running(
            df,
            output_col,
            value,
            lambda column: last(column, ignorenulls=True),
            lambda prefix, local: coalesce(local, prefix),
        )

    def surroundings(
        self, df: DataFrame, value_col: str, prev_col: str, next_col: str
    ) -> DataFrame:
        """Return rows where ``value_col`` is null, with the key's previous and next non-null value.

        Non-null rows are dropped after the first shuffle unless they are last in their block.
        """
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        in_block = self._inside_block()
        cross_block = self._across_blocks(col("_closes"))
        running_frame = in_block.rowsBetween(start, 0)
        full_frame = in_block.rowsBetween(start, end)

        def next_non_null(col_name: str) -> Column:
            return expr(f"lead({col_name}) IGNORE NULLS")

        local_df = self._with_edges(df).withColumns(
            {
                prev_col: last(value_col, ignorenulls=True).over(running_frame),
                next_col: next_non_null(value_col).over(in_block),
                "_first": when(
                    col("_closes"),
                    first(value_col, ignorenulls=True).over(running_frame),
                ),
            }
        )
        merged = local_df.where(isnull(value_col) | col("_closes")).withColumns(
            {
                "_earlier": last(prev_col, ignorenulls=True).over(
                    cross_block.rowsBetween(start, -1)
                ),
                "_later": next_non_null("_first").over(cross_block),
            }
        )
        final_cols = {
            prev_col: coalesce(prev_col, last("_earlier").over(full_frame)),
            next_col: coalesce(next_col, last("_later").over(full_frame)),
        }
        filled = merged.withColumns(final_cols).where(isnull(value_col))
        return filled.select(*df.columns, prev_col, next_col)

    def number(self, df: DataFrame, output_col: str, limit: int = 0) -> DataFrame:
        """Number each key's rows from 1 and keep the first ``limit``; 0 keeps them all."""
        if limit < 0:
            raise ValueError("the number of rows to keep must not be negative")
        if can_limit_before_shuffle(df, limit):
            return top_per_key(df, self.keys, self.order, limit, output_col)
        numbered = self.running_sum(df, output_col, lit(1))
        return numbered.where(col(output_col) <= limit) if limit else numbered

    def runs(
        self, df: DataFrame, value_col: str, time_col: str, min_length: int
    ) -> DataFrame:
        """Return one row per maximal run of at least ``min_length`` rows with equal ``value_col``.

        The output has the keys, the value, ``run_start``, ``run_end`` and ``run_length``.
        """
        in_block = self._inside_block()
        is_change = ~col(value_col).eqNullSafe(F.lag(value_col).over(in_block))
        local_runs = (
            self._with_edges(df)
            .withColumn("_piece", count_if(is_change).over(in_block))
            .groupBy(*self.keys, "_block", "_piece", value_col)
            .agg(
                F.min(time_col).alias("run_start"),
                F.max(time_col).alias("run_end"),
                count("*").alias("run_length"),
                F.max("_opens").alias("_opens"),
                F.max("_closes").alias("_closes"),
            )
        )
        at_boundary = col("_opens") | col("_closes")
        meets_min_length = col("run_length") >= min_length
        cross_block = Window.partitionBy(*self.keys, "_lane").orderBy(
            "_block", "_piece"
        )
        continues_run = col("_opens") & col(value_col).eqNullSafe(
            F.lag(value_col).over(cross_block)
        )
        return (
            local_runs.where(at_boundary | meets_min_length)
            .withColumn("_lane", when(~at_boundary, col("_block")))
            .withColumn("_run", count_if(~continues_run).over(cross_block))
            .groupBy(*self.keys, "_lane", "_run", value_col)
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("run_length").alias("run_length"),
            )
            .where(meets_min_length)
            .drop("_lane", "_run")
        )

    def periods(
        self,
        df: DataFrame,
        value_col: str,
        time_col: str,
        end_col: str,
        number_col: str,
    ) -> DataFrame:
        """Return the rows where ``value_col`` changes to a non-null value, numbered from 1.

        ``end_col`` is the time of the key's next change, including a change to null. A single pass
        over the first row of each block resolves everything that crosses a block boundary.
        """
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        in_block = self._inside_block()
        cross_block = Window.partitionBy(*self.keys, "_lane").orderBy(*self.order)
        full_frame = in_block.rowsBetween(start, end)
        current = col(value_col)
        starts_block = col("_opens")
        is_change = col("_turns")
        timestamp = col(time_col)
        starts_period = is_change & current.isNotNull()

        def next_non_null(column: Column, window: WindowSpec) -> Column:
            reversed_frame = window.orderBy(*map(desc, self.order)).rowsBetween(
                start, -1
            )
            return last(column, ignorenulls=True).over(reversed_frame)

        local_df = (
            self._with_edges(df)
            .withColumn(
                "_turns",
                ~starts_block & ~current.eqNullSafe(F.lag(current).over(in_block)),
            )
            .where(starts_block | is_change)
            .withColumns(
                {
                    end_col: F.lead(timestamp).over(in_block),
                    number_col: count_if(starts_period).over(in_block),
                    "_periods": count_if(starts_period).over(full_frame),
                    "_final": last(current).over(full_frame),
                    "_lane": when(~starts_block, col("_block")),
                }
            )
        )
        is_boundary_change = ~current.eqNullSafe(F.lag("_final").over(cross_block))
        period_count = F.sum(col("_periods") + starts_period.cast("int")).over(
            cross_block
        )
        first_change_time = when(is_change, timestamp).otherwise(col(end_col))
        merged = local_df.withColumn(
            "_turns", is_change | is_boundary_change
        ).withColumns(
            {
                "_earlier": period_count - col("_periods"),
                "_next": next_non_null(first_change_time, cross_block),
            }
        )
        final_cols = {
            end_col: coalesce(end_col, first("_next").over(in_block)),
            number_col: col(number_col) + first("_earlier").over(in_block),
        }
        periods_df = merged.withColumns(final_cols).where(starts_period)
        return periods_df.select(*df.columns, end_col, number_col)

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)

    def _across_blocks(self, condition: Column) -> WindowSpec:
        """Partition rows matching ``condition`` by key only, and all others by key and block."""
        subpartition = when(~condition, col("_block"))
        return Window.partitionBy(*self.keys, subpartition).orderBy(*self.order)

    def _with_edges(self, df: DataFrame) -> DataFrame:
        in_block = self._inside_block()
        return df.withColumn("_block", self.block).withColumns(
            {
                "_opens": F.lag(lit(False), default=True).over(in_block),
                "_closes": F.lead(lit(False), default=True).over(in_block),
            }
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, shift: Column, boundary_col: str
    ) -> DataFrame:
        cross_block = self._across_blocks(col("_opens") | col("_closes"))
        return (
            self._with_edges(df)
            .withColumn("_near", shift.over(self._inside_block()))
            .withColumn(
                output_col,
                when(col(boundary_col), shift.over(cross_block)).otherwise(
                    col("_near")
                ),
            )
            .drop("_block", "_opens", "_closes", "_near")
        )

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        running_frame = self._inside_block().rowsBetween(start, Window.currentRow)
        preceding_blocks = self._across_blocks(col("_closes")).rowsBetween(start, -1)
        full_frame = self._inside_block().rowsBetween(start, end)
        return (
            self._with_edges(df)
            .withColumn("_own", aggregate(value).over(running_frame))
            .withColumn("_carried", aggregate(col("_own")).over(preceding_blocks))
            .withColumn(
                output_col, combine(last("_carried").over(full_frame), col("_own"))
            )
            .drop("_block", "_opens", "_closes", "_own", "_carried")
        )


def take_first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered in ``rank_col``, using blocks if needed."""
    if can_limit_before_shuffle(df, limit):
        return top_per_key(df, keys, order, limit, rank_col)
    return BlockedWindow.balanced(df, keys, *order).number(df, rank_col, limit)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    probe_id_cols: Sequence[str],
    *,
    balanced: bool = False,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before its timestamp.

    The event columns are null if there is no match. Both sides must have ``time_col``; events must
    be unique by keys and time, and probes by ``probe_id_cols``. The sides are unioned and forward
    filled rather than joined pairwise, so the cost stays linear when a key has many rows in both.
    ``balanced`` selects ``BlockedWindow.balanced`` instead of ``BlockedWindow.over_time``.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    event_structs = events.select(*keys, time_col, struct(*value_cols).alias("_event"))
    merged = probes.unionByName(event_structs, allowMissingColumns=True)
    merged = merged.withColumn("_is_probe", col("_event").isNull())
    order = (time_col, "_is_probe", *probe_id_cols)
    if balanced:
        window = BlockedWindow.balanced(merged, keys, *order)
    else:
        window = BlockedWindow.over_time(keys, *order)
    filled = window.running_last(merged, "_latest", col("_event"))
    return filled.where("_is_probe").select(*probes.columns, "_latest.*")


def nearest_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    probe_id_cols: Sequence[str],
) -> DataFrame:
    """Like ``as_of_join``, but return two rows per probe: the backward and the forward match.

    Both come from one pass over the union. An event at the probe's exact time matches both ways.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    event_structs = events.select(
        *keys, time_col, struct(time_col, *value_cols).alias("_event")
    )
    merged = probes.unionByName(event_structs, allowMissingColumns=True)
    merged = merged.withColumn("_is_probe", col("_event").isNull())
    window = BlockedWindow.over_time(keys, time_col, "_is_probe", *probe_id_cols)
    prev_event = col("_before")
    next_event = when(prev_event[time_col] == col(time_col), prev_event).otherwise(
        col("_after")
    )
    return (
        window.surroundings(merged, "_event", "_before", "_after")
        .withColumn("_event", explode(array(prev_event, next_event)))
        .select(*probes.columns, *[f"_event.{name}" for name in value_cols])
    )


def _sample_sorted_rows(df: DataFrame, limit: int) -> Column:
    """Sample at most ``limit`` rows and return them as a constant, sorted array of structs."""
    sampled = df.orderBy(xxhash64(*df.columns)).limit(limit)
    json_array = to_json(
        sort_array(collect_list(struct("*"))), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    return from_json(
        lit(sampled.agg(json_array).first()[0]),
        ArrayType(df.schema),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
