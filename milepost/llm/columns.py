"""Helpers for building column expressions and passing input columns through an operator."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as valid UTF-8 bytes, treating null as an empty string."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *added_cols
    )
