"""A distributed Bloom filter, stored as a table so it can exceed a single machine's memory.

Each value sets a few bits of a single 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building is therefore a ``bit_or`` aggregation, and probing
is one equi-join. At two bytes per value, the false positive rate is about 1 in 200.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from milepost.operators.joins import lookup_join

_VALUES_PER_WORD = 4
_WORDS_PER_PAGE = 32
_BITS_PER_VALUE = 6


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter of a column's non-null values, with one row of ``words`` per page."""
    values = df.select(value_col).dropna()
    num_pages = values.distinct().count() // (_VALUES_PER_WORD * _WORDS_PER_PAGE) + 1
    hashed = values.withColumns(_bit_positions(value_col, num_pages))
    words = [
        bit_or(when(col("_word") == word_index, col("_mask")).otherwise(0))
        for word_index in range(_WORDS_PER_PAGE)
    ]
    pages = hashed.groupBy(col("_page").alias("page")).agg(array(*words).alias("words"))
    return pages.select("page", lit(num_pages).cast("bigint").alias("pages"), "words")


def probe_bloom_filter(
    df: DataFrame, value_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Flag values that may be in the Bloom filter; there are no false negatives."""
    first_page = bloom_filter.select("pages").first()
    hashed = df.withColumns(
        _bit_positions(value_col, first_page.pages if first_page else 1)
    )
    pages = bloom_filter.select(
        col("page").alias("_page"), col("words").alias("_words")
    )
    set_bits = get("_words", col("_word")).bitwiseAND(col("_mask"))
    might_contain = set_bits.eqNullSafe(col("_mask")).alias(output_col)
    return lookup_join(hashed, pages, ["_page"], "left").select(
        *df.columns, might_contain
    )


def _bit_positions(value_col: str, num_pages: int) -> dict[str, Column]:
    """Hash a value to a page, a word within that page and a bit mask within that word."""

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(xxhash64(value_col, lit(salt)), lit(num_buckets))

    one = lit(1).cast("bigint")
    mask = lit(0).cast("bigint")
    for bit in range(_BITS_PER_VALUE):
        mask = mask.bitwiseOR(
            call_function("shiftleft", one, hash_bucket(f"bit {bit}", 64).cast("int"))
        )
    word_index = hash_bucket("word", _WORDS_PER_PAGE).cast("int")
    return {"_page": hash_bucket("page", num_pages), "_word": word_index, "_mask": mask}
