"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from milepost.functions.payloads import is_well_formed, parse_json_object, quote_numbers


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters read the column instead of recomputing it.

    Catalyst inlines an expression into every filter it pushes down; a generator blocks pushdown.
    """
    return df.withColumn(output_col, explode(array(expr)))


def with_json_fields(
    df: DataFrame, json_text: Column, keys: Sequence[str]
) -> DataFrame:
    """Parse a JSON object once and add a string column for each of the top-level ``keys``.

    ``readable`` indicates whether the input is a valid JSON object; if not, every field is null.
    """
    schema = ", ".join(f"{key} STRING" for key in keys)
    raw_df = df.withColumn("_sent", json_text)
    json_struct = parse_json_object(quote_numbers(col("_sent"), keys), schema)
    parsed_df = with_column_no_pushdown(raw_df, "_object", json_struct)
    validated_df = parsed_df.withColumn("readable", is_well_formed(col("_object")))
    # Number quoting also alters nested objects and arrays, so read those rare values from raw JSON.
    fields = [
        f"CASE WHEN NOT readable THEN NULL WHEN left(_object.{key}, 1) IN ('{{', '[') "
        f"THEN get_json_object(_sent, '$.{key}') ELSE _object.{key} END AS {key.lower()}"
        for key in keys
    ]
    return validated_df.selectExpr("*", *fields).drop("_sent", "_object")
