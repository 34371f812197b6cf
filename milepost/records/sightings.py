"""Sightings: the CSV lines that devices store before publishing them as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    get,
    isnull,
    least,
    lit,
    lpad,
    pmod,
    regexp_extract,
    shiftright,
    split,
    when,
    xxhash64,
)

from milepost.functions.numbers import lenient_int
from milepost.functions.payloads import payload_bytes, row_to_json
from milepost.functions.times import utc_day, wire_timestamp
from milepost.operators.columns import with_column_no_pushdown
from milepost.operators.sequences import BlockedWindow
from milepost.records.readings import SPEED_LIMIT, is_speeding
from milepost.schemas import (
    CSV_DIALECT,
    READING_KEYS,
    SIGHTING_CSV_SCHEMA,
    SIGHTING_FIELDS,
)

NUM_SHARDS = 16

_LINE_BLOCK_BITS = 16
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
# Spark's CSV parser fails the job if a line has too many fields, so truncate lines to six fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+'
_SIGHTING_FIELDS_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(SIGHTING_FIELDS) - 1}}}"
)
_MAX_FIRST_ID = 2**63 - 2**31


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines_df.where(col("line_no") > 0)


def filter_non_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that are neither null nor blank."""
    return drop_header_lines(lines_df).where(col("line_text").rlike(_NON_BLANK_PATTERN))


def limit_lines_per_file(lines_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` data lines per file, numbered in ``row_no``; 0 means no limit."""
    file_window = BlockedWindow(
        ["file_id"], ["line_no"], shiftright("line_no", _LINE_BLOCK_BITS)
    )
    numbered_df = file_window.number(drop_header_lines(lines_df), "row_no", count)
    return numbered_df.withColumn("row_no", col("row_no").cast("int"))


def with_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the six sighting fields, honouring quotes. Drops blank lines."""
    truncated_line = regexp_extract("line_text", _SIGHTING_FIELDS_PATTERN, 0)
    fields = from_csv(truncated_line, SIGHTING_CSV_SCHEMA.lower(), CSV_DIALECT)
    non_blank_df = lines_df.where(col("line_text").rlike(_NON_BLANK_PATTERN))
    return with_column_no_pushdown(non_blank_df, "fields", fields).select(
        *lines_df.columns, "fields.*"
    )


def parse_sightings(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines of device files into sightings."""
    return with_csv_fields(drop_header_lines(lines_df)).drop("line_text")


def find_sighting_violations(
    lines_df: DataFrame, speed_limit: int = SPEED_LIMIT
) -> DataFrame:
    """Return timestamped sightings above the speed limit, with a UTC ``day`` and integer speed."""
    sightings_df = parse_sightings(lines_df.dropna(subset="seen_at"))
    typed_df = sightings_df.withColumn("speed", lenient_int(col("speed")))
    violations_df = typed_df.where(is_speeding(speed_limit))
    day = utc_day("seen_at").alias("day")
    return violations_df.select("file_id", "line_no", "seen_at", day, *SIGHTING_FIELDS)


def split_fields_ignoring_quotes(line: Column) -> dict[str, Column]:
    """Split a line into the six sighting fields as devices do: on every comma, ignoring quotes."""
    values = split(line, ",", len(SIGHTING_FIELDS) + 1)
    return {name: get(values, index) for index, name in enumerate(SIGHTING_FIELDS)}


def with_message(lines_df: DataFrame) -> DataFrame:
    """Add message columns to each data line, with a ``reason`` if it cannot be published.

    The message ID, shard and arrival time are derived from the line, so republishing produces the
    same message. IDs are consecutive within a file, starting from a hash of its full 64-bit ID.
    """
    timestamp = wire_timestamp(col("seen_at"))
    readings_df = drop_header_lines(lines_df).withColumns(
        {"iottimestamp": timestamp, **split_fields_ignoring_quotes(col("line_text"))}
    )
    reason = (
        when(isnull("line_text"), "no_text")
        .when(isnull("speed"), "too_few_fields")
        .when(isnull("seen_at"), "no_time")
    )
    first_id = least(xxhash64("file_id"), lit(_MAX_FIRST_ID))
    shard = pmod(xxhash64("file_id", "line_no"), lit(NUM_SHARDS))
    return readings_df.withColumns(
        {
            "reason": reason,
            "message_id": first_id + col("line_no"),
            "shard_id": concat(lit("shard-"), lpad(shard.cast("string"), 2, "0")),
            "client_id": concat(lit("file-"), "file_id"),
            "arrived_at": col("seen_at"),
            "payload": payload_bytes(row_to_json(READING_KEYS)),
        }
    )
