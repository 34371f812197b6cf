"""Union helpers and joins that tolerate a heavily skewed left side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join a fact table to a lookup table, keeping the fact columns first.

    No join strategy is forced: Spark broadcasts a side that is small enough, and otherwise splits
    skewed partitions. AQE skew handling requires both sides to read directly from a shuffle, which
    a lookup that was just grouped by the join keys would skip. Also joining on the hash of the keys
    gives each side its own shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    key_conditions = [f"{key} {equality_op} {alias}" for key, alias in aliases.items()]
    hash_condition = f"hash({', '.join(keys)}) = hash({', '.join(aliases.values())})"
    condition = expr(" AND ".join([hash_condition, *key_conditions]))
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
