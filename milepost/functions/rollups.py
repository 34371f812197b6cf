"""Helpers for labelling rollup aggregation levels."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, get, grouping_id, lit


def rollup_level(*level_names: str) -> Column:
    """Label each row's aggregation level in a rollup's ``agg``.

    Pass the names in order from the finest level to the grand total. The label distinguishes
    subtotal rows from groups whose key is actually null.
    """
    return get(lit(list(level_names)), bit_count(grouping_id())).alias("level")
