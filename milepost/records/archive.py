"""Format archive records as JSON lines and parse the legacy writer's concatenated records."""

import re
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from milepost.functions.numbers import strict_int
from milepost.functions.payloads import row_to_json
from milepost.operators.columns import with_column_no_pushdown
from milepost.schemas import READING_FIELDS, READING_KEYS, VIOLATION_KEY

_TEXT_KEYS = READING_KEYS[:-1]
_RECORD_PREFIX = f'{{"{_TEXT_KEYS[0]}":"'
_RECORD_SUFFIX_PATTERN = r'(?s)\A(.*)","speed":(-?\d+)\}\z'


def format_archive_line() -> Column:
    """Serialize a complete violation as one line of valid JSON, with the speed unquoted."""
    return row_to_json(READING_KEYS)


def parse_archive_fragments(objects: DataFrame) -> DataFrame:
    """Split legacy files at each record prefix and parse them, keyed by ``object_id`` and ``pos``.

    A well-formed fragment has ``status`` ``ok`` and the seven fields, extracted without unescaping.
    Any other is marked ``damaged`` and preserved in ``damaged_text``.
    """
    raw_fragments = split("body", f"(?={re.escape(_RECORD_PREFIX)})")
    stripped = transform(raw_fragments, lambda fragment: rtrim(fragment, lit("\n")))
    fragments = objects.select(
        "object_id",
        "delivered_at",
        posexplode(array_remove(stripped, "")).alias("pos", "piece"),
    )
    is_valid = isnotnull("speed")
    return _extract_fields(fragments).select(
        "object_id",
        "delivered_at",
        "pos",
        when(is_valid, "ok").otherwise("damaged").alias("status"),
        *[when(is_valid, col(key.lower())).alias(key.lower()) for key in _TEXT_KEYS],
        "speed",
        when(~is_valid, col("piece")).alias("damaged_text"),
    )


def is_recovered() -> Column:
    """Return whether a fragment was parsed as a complete record."""
    return col("status") == "ok"


def parse_archive_records(objects: DataFrame) -> DataFrame:
    """Return the complete records in legacy archive files, including duplicates."""
    return parse_archive_fragments(objects).where(is_recovered())


def get_latest_records(objects: DataFrame) -> DataFrame:
    """Return each violation's latest archived version, with its version count as ``n_records``."""
    value_columns = [name for name in READING_FIELDS if name not in VIOLATION_KEY]
    versions = parse_archive_records(objects).groupBy(*VIOLATION_KEY)
    latest = versions.agg(
        F.max(struct("delivered_at", "object_id", "pos", *value_columns)).alias(
            "latest"
        ),
        count("*").alias("n_records"),
    )
    return latest.select("*", "latest.*").select(*READING_FIELDS, "n_records")


def _extract_fields(fragments: DataFrame) -> DataFrame:
    """Extract fields from left to right; ``speed`` is null unless the fragment is well formed.

    The legacy writer did not escape values, so each ends at the first occurrence of the next key.
    """
    fragment = col("piece")
    remainder = col("rest")
    after_prefix = when(
        fragment.startswith(_RECORD_PREFIX),
        substr(fragment, lit(len(_RECORD_PREFIX) + 1)),
    )
    fragments = fragments.withColumn("rest", after_prefix)
    for key, next_key in pairwise(_TEXT_KEYS):
        separator = f'","{next_key}":"'
        fragments = fragments.withColumn(
            key.lower(), substring_index(remainder, separator, 1)
        )
        next_value_pos = length(key.lower()) + len(separator) + 1
        fragments = fragments.withColumn("rest", substr(remainder, next_value_pos))
    fragments = fragments.withColumn(
        _TEXT_KEYS[-1], regexp_extract(remainder, _RECORD_SUFFIX_PATTERN, 1)
    )
    return with_column_no_pushdown(
        fragments,
        "speed",
        strict_int(regexp_extract(remainder, _RECORD_SUFFIX_PATTERN, 2)),
    )
