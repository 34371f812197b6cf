"""Temperature mixing: resample sources so that their token shares follow smoothed weights.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the natural mix
and 0 weights all sources equally. Its token quota is then filled from shuffled blocks of its
documents. A source of n documents has about √n blocks, so no task sorts more than about √n of its
rows, and the texts are only joined to a lookup table with one row per source.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from milepost.llm.columns import nest_row, unnest_row
from milepost.operators.joins import lookup_join
from milepost.scratch import materialize

_BISECTIONS, _ROUNDING = 50, 1e-12


def mix_sources(
    documents: DataFrame,
    n_tokens: Column,
    *,
    budget: int | None = None,
    target_entropy: float = 0.999,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus size), with one row per document occurrence.

    ``n_tokens`` is each document's token count; see ``choose_exponent`` for the targets. Adds
    ``source_weight``, ``epoch`` (0 for the first occurrence) and ``block_order``, a sort key that
    shuffles the blocks of all sources and epochs for training. No document repeats until its source
    is exhausted, and each source meets its quota to within half a document.

    A null ``source`` is treated as its own source. Null token counts are treated as 0, and sources
    with no tokens are dropped. Rows with the same or a null ``doc_id`` are sampled together. The
    result depends on the seed but not on partitioning or row order.
    """
    sample_key = xxhash64("doc_id", lit(seed)).alias("draw")
    size = greatest(n_tokens.cast("long"), lit(0)).alias("tokens")
    sizes = materialize(documents.select("source", sample_key, size))
    quotas = materialize(_compute_quotas(sizes, budget, target_entropy, max_repeats))
    plan = materialize(
        _join_on_source(
            quotas, _find_partial_epoch_cutoffs(sizes, quotas, seed), "left"
        )
    )
    epoch = col("epoch")
    block_order = col("block_order")
    within_cutoff = (block_order < col("last_block")) | (
        (block_order == col("last_block")) & (col("draw") <= col("last_draw"))
    )
    sampled = (
        _join_on_source(nest_row(documents, "source", sample_key), plan)
        .withColumn("epoch", explode(sequence(lit(0), "whole_epochs")))
        .withColumn("block_order", _block_order(epoch, seed))
        .where((epoch < col("whole_epochs")) | within_cutoff)
    )
    return unnest_row(sampled, "source_weight", "epoch", "block_order")


def choose_exponent(
    size_histogram: Mapping[int, int],
    budget: int,
    target_entropy: float,
    max_repeats: float,
) -> float:
    """Lower the exponent until the mix reaches the target entropy or a source's repeat limit.

    ``target_entropy`` is a fraction of the entropy of uniform weights. ``max_repeats`` limits the
    epochs over any one source. Raises ``ValueError`` if no mix fills the budget within that limit.
    """
    if not size_histogram:
        return 1.0
    sizes, source_counts = np.array(sorted(size_histogram.items()), float).T

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy >= target_entropy * np.log(source_counts.sum()) - _ROUNDING

    def within_repeat_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / sizes
        ).max() <= max_repeats + _ROUNDING

    if not within_repeat_limit(1.0):
        raise ValueError(
            f"{budget} tokens take more than {max_repeats} passes over the corpus"
        )
    return max(
        _bisect_exponent(1.0, 0.0, meets_entropy_target),
        _bisect_exponent(0.0, 1.0, within_repeat_limit),
    )


def _bisect_exponent(
    target: float, feasible: float, predicate: Callable[[float], bool]
) -> float:
    """Bisect from ``feasible`` to the exponent nearest ``target`` that satisfies ``predicate``."""
    if predicate(target):
        return target
    for _ in range(_BISECTIONS):
        midpoint = (target + feasible) / 2
        target, feasible = (
            (target, midpoint) if predicate(midpoint) else (midpoint, feasible)
        )
    return feasible


def _compute_quotas(
    sizes: DataFrame, budget: int | None, entropy: float, max_repeats: float
) -> DataFrame:
    """Compute each source's weight and its quota, as whole epochs plus a remainder in tokens."""
    blocks = ceil(sqrt(F.count("*"))).alias("blocks")
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("tokens").alias("total"), blocks)
        .where("total > 0")
    )
    # Safe to collect: sources totalling t tokens have fewer than √(2t) distinct sizes.
    size_histogram = dict(totals.groupBy("total").count().collect())
    if budget is None:
        budget = sum(size * count for size, count in size_histogram.items())
    exponent = choose_exponent(size_histogram, budget, entropy, max_repeats)
    weight_sum = sum(
        size**exponent * count for size, count in sorted(size_histogram.items())
    )
    weight = F.pow("total", exponent) / weight_sum
    quota = F.round(weight * budget).cast("long")
    return totals.select(
        "source",
        "blocks",
        weight.alias("source_weight"),
        floor(quota / col("total")).cast("int").alias("whole_epochs"),
        (quota % col("total")).alias("remainder"),
    )


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the last block of each source's partial epoch and the last ``draw`` sampled from it."""
    docs = _join_on_source(sizes, quotas).withColumn(
        "last_block", _block_order(col("whole_epochs"), seed)
    )
    budget = col("remainder")
    tokens = col("tokens")
    last_blocks = (
        _allocate_token_budget(docs, "last_block")
        .where((budget > 0) & (budget <= tokens))
        .drop("tokens")
    )
    keys = ["source", "last_block"]
    candidates = lookup_join(
        docs.drop("remainder"), last_blocks, keys, match_nulls=True
    )
    last_draw = F.max(when(2 * budget >= tokens, col("draw"))).alias("last_draw")
    return (
        _allocate_token_budget(candidates, "last_block", "draw")
        .groupBy(*keys)
        .agg(last_draw)
    )


def _allocate_token_budget(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sum tokens by source and ``sort_cols``; ``remainder`` is the budget left before a group."""
    totals = df.groupBy("source", "remainder", *sort_cols).agg(
        F.sum("tokens").alias("tokens")
    )
    spent = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(*sort_cols)
    ) - col("tokens")
    return totals.withColumn("remainder", col("remainder") - spent)


def _block_order(epoch: Column, seed: int) -> Column:
    return xxhash64("source", pmod("draw", "blocks"), epoch, lit(seed))


def _join_on_source(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    return lookup_join(df, lookup, ["source"], how, match_nulls=True)
