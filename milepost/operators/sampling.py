"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from milepost.functions.numbers import floor_divide
from milepost.operators.joins import lookup_join
from milepost.operators.quantiles import compute_cumulative_counts

_BIN_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, and add a sampling ``weight``.

    Rows with the lowest seeded hash of ``id_cols`` are selected, so the result is independent of
    row order and cluster layout. A stratum is never fully sorted: a histogram of the hashes gives
    each bin's quota, and only bins with a positive quota are ranked.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    exact_fraction = Fraction(str(fraction))
    hashed = df.withColumn("_lot", xxhash64(lit(seed), *id_cols))
    hashed = hashed.withColumn("_bin", shiftright("_lot", 64 - _BIN_BITS))

    scaled_total = col("total").cast("decimal(20,0)") * exact_fraction.numerator
    sample_size = -floor_divide(-scaled_total, exact_fraction.denominator)
    quotas = compute_cumulative_counts(hashed, strata, "_bin").select(
        *strata,
        "_bin",
        (sample_size - col("up_to") + col("count")).alias("_quota"),
        (col("total") / sample_size).alias("weight"),
    )
    bin_keys = [*strata, "_bin"]
    candidates = lookup_join(
        hashed, quotas.where(col("_quota") > 0), bin_keys, match_nulls=True
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bin_keys).orderBy("_lot", *id_cols)
    )
    ranked = candidates.withColumn("_place", row_number)
    return ranked.where(col("_place") <= col("_quota")).select(*df.columns, "weight")
