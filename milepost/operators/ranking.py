"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def can_limit_before_shuffle(df: DataFrame, limit: int) -> bool:
    """Return whether ``top_per_key`` can apply ``limit`` before the shuffle, avoiding skew."""
    return 0 < limit <= int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF))


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Up to ``WINDOW_GROUP_LIMIT_CONF``, 1000 by default, Spark applies the limit in every task before
    the shuffle, so a hot key shuffles no more rows than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")
