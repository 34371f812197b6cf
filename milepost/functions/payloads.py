"""Encode and decode the binary, base64 and JSON payloads of devices, streams and the archive."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    try_to_binary,
    uuid,
    when,
)

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Matches text where no colon is followed by a non-integer number, ignoring colons in timestamps.
_NO_UNQUOTED_FLOAT_PATTERN = (
    r"\A(?:(?>[^:]*):(?!(?<!\d:)\s*+(?:-0|-?\d++[.eE])))*+(?>[^:]*)\z"
)


def payload_text(payload: Column) -> Column:
    """Decode a UTF-8 payload, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def payload_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def decode_base64(text: Column) -> Column:
    """Decode standard base64, ignoring line breaks. Return null for invalid input."""
    stripped = replace(replace(text, lit("\r")), lit("\n"))
    has_valid_chars = stripped.rlike(r"\A[A-Za-z0-9+/=]*+\z")
    return when(has_valid_chars, try_to_binary(stripped, lit("base64")))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse strict JSON against a DDL schema.

    Spark returns partial results for malformed objects, so check ``is_well_formed`` before using
    a field.
    """
    return from_json(
        text, f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING", _STRICT_JSON_OPTIONS
    )


def is_well_formed(parsed: Column) -> Column:
    """Return whether ``parse_json_object`` parsed a complete JSON object matching the schema."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def quote_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote the numeric values of the given keys (case-insensitive) to preserve their formatting.

    Spark normalizes numbers read into a string field: ``1e2`` to ``100.0``, ``38.50`` to ``38.5``.
    Few payloads contain such numbers, so a cheap pre-check skips the slower regex for the rest.
    """
    key_pattern = "|".join(map(re.escape, keys))
    field_pattern = (
        rf'("(?i:{key_pattern})"\s*:\s*)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])'
    )
    quoted = regexp_replace(text, field_pattern, '$1"$2"')
    return when(text.rlike(_NO_UNQUOTED_FLOAT_PATTERN), text).otherwise(quoted)


def row_to_json(keys: Sequence[str]) -> Column:
    """Serialize the columns for the given keys as compact JSON, in key order, omitting nulls."""
    fields = ", ".join(f"{key.lower()} AS {key}" for key in keys)
    return expr(f"to_json(struct({fields}))")


def first_missing_key(keys: Sequence[str]) -> Column:
    """Return the first key whose column is null, or null if none are missing."""
    cases = " ".join(f"WHEN {key.lower()} IS NULL THEN '{key}'" for key in keys)
    return expr(f"CASE {cases} END")


def random_partition_key() -> Column:
    """Generate a random UUID to distribute messages evenly across a stream's shards."""
    return uuid()
