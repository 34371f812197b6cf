"""Exact order statistics from histograms, without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from milepost.functions.numbers import floor_divide
from milepost.operators.joins import lookup_join


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute a cumulative histogram per key for a low-cardinality column.

    ``count`` is the number of rows with the value, ``up_to`` the number at or below it and
    ``total`` the number for the key.
    """
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).count()
    return counts.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy(value_col)),
            "total": F.sum("count").over(window),
        }
    )


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Aggregate cumulative counts to the lowest value with ``percent``% of rows at or below it."""
    return F.min(when(col("up_to") * 100 >= col("total") * percent, col(value_col)))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key.

    For an even count, the two middle values are averaged. A coarse histogram locates the one or two
    bins containing the median, and only those are counted by value. The input is scanned twice.
    """
    binned = df.select(
        *keys, value_col, floor_divide(col(value_col), bin_width).alias("_bin")
    )
    count_below = col("up_to") - col("count")
    median_bins = (
        compute_cumulative_counts(binned, keys, "_bin")
        .where(col("total").between(2 * count_below, 2 * col("up_to")))
        .select(*keys, "_bin", (col("total") - 2 * count_below).alias("_twice_middle"))
    )
    candidates = lookup_join(binned, median_bins, [*keys, "_bin"], match_nulls=True)
    return (
        compute_cumulative_counts(
            candidates, [*keys, "_bin", "_twice_middle"], value_col
        )
        .where(col("_twice_middle").between(2 * count_below, 2 * col("up_to")))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
