"""Dead-letter detection and recovery for messages with no plate or speed the main job can parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    posexplode,
    regexp_replace,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from milepost.functions.numbers import lenient_int
from milepost.functions.payloads import payload_text, quote_numbers
from milepost.operators.columns import with_column_no_pushdown
from milepost.records.readings import SPEED_LIMIT, is_speeding, parse_raw_readings
from milepost.schemas import PLATE, READING_KEYS


def find_dead_letters(messages_df: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, plus a ``reason``: not_an_object, no_plate or no_speed."""
    reason = (
        when(~col("readable"), "not_an_object")
        .when(isnull(PLATE), "no_plate")
        .when(lenient_int(col("speed")).isNull(), "no_speed")
    )
    classified_df = parse_raw_readings(messages_df).select(
        *messages_df.columns, reason.alias("reason")
    )
    return classified_df.dropna(subset="reason")


def recover_violations(
    dead_letters_df: DataFrame, speed_limit: int = SPEED_LIMIT
) -> DataFrame:
    """Explode each payload into its recoverable violations that have a plate, indexed by ``pos``.

    Handles three format errors: readings wrapped in an array, keys in the wrong case, and an
    ``mph`` suffix on the speed. Missing data is not inferred, so truncated payloads yield no rows.
    """
    text = payload_text(col("payload"))
    json_array = when(
        text.rlike(r"\A\s*\{"), concat(lit("["), text, lit("]"))
    ).otherwise(text)
    arrays_df = with_column_no_pushdown(dead_letters_df, "listed", json_array).drop(
        "payload"
    )
    elements = arrays_zip(
        try_variant_get(try_parse_json("listed"), "$", "array<variant>").alias("typed"),
        from_json("listed", "array<string>").alias("sent"),
        from_json(quote_numbers(col("listed"), READING_KEYS), "array<string>").alias(
            "quoted"
        ),
    )
    objects_df = arrays_df.select(
        "*", posexplode(elements).alias("pos", "element")
    ).where(schema_of_variant("element.typed").startswith("OBJECT"))
    for col_name in ("sent", "quoted"):
        field_map = from_json(f"element.{col_name}", "map<string, string>")
        objects_df = with_column_no_pushdown(objects_df, col_name, field_map)
    fields_df = objects_df.withColumns(
        {key.lower(): _get_field_case_insensitive(key) for key in READING_KEYS}
    )
    speed = lenient_int(regexp_replace("speed", r"(?i)mph\z", ""))
    readings_df = with_column_no_pushdown(fields_df, "speed", speed).drop(
        "listed", "element", "sent", "quoted"
    )
    return readings_df.where(isnotnull(PLATE) & is_speeding(speed_limit))


def _get_field_case_insensitive(key: str) -> Column:
    """Look up a value by exact key, falling back to the case-insensitive match that sorts first."""
    matching_keys = F.filter(
        map_keys("sent"), lambda name: name.rlike(rf"(?i)\A{key}\z")
    )
    resolved_key = when(map_contains_key("sent", key), key).otherwise(
        array_min(matching_keys)
    )
    raw_value, quoted_value = (
        try_element_at(col_name, resolved_key) for col_name in ("sent", "quoted")
    )
    return when(raw_value.rlike(r"\A[{\[]"), raw_value).otherwise(quoted_value)
