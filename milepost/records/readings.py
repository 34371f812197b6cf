"""Parsing of device readings (one per message) and detection of speeding violations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from milepost.functions.numbers import lenient_int
from milepost.functions.payloads import payload_text
from milepost.functions.times import utc_day, wire_time
from milepost.operators.columns import with_column_no_pushdown, with_json_fields
from milepost.schemas import PLATE, READING_KEYS

SPEED_LIMIT = 75
# Arrival-time interval covered by one micro-batch of the live stream.
BATCH_DURATION = timedelta(seconds=5)


def parse_raw_readings(messages_df: DataFrame) -> DataFrame:
    """Add the reading fields from each ``payload`` as strings, plus a ``readable`` flag."""
    return with_json_fields(messages_df, payload_text(col("payload")), READING_KEYS)


def parse_readings(messages_df: DataFrame) -> DataFrame:
    """Replace each payload with its reading fields (speed as an integer), or nulls if malformed."""
    readings_df = parse_raw_readings(messages_df).drop("payload", "readable")
    return readings_df.withColumn("speed", lenient_int(col("speed")))


def parse_speed_readings(messages_df: DataFrame) -> DataFrame:
    """Return each message's plate, with its timestamp and speed as both raw and typed values."""
    return parse_raw_readings(messages_df).select(
        "message_id",
        PLATE,
        col("iottimestamp").alias("raw_timestamp"),
        col("speed").alias("raw_speed"),
        clock_time().alias("reading_time"),
        lenient_int(col("speed")).alias("speed"),
    )


def is_speeding(speed_limit: int = SPEED_LIMIT, speed_col: str = "speed") -> Column:
    """Return whether the speed exceeds the limit, or null if the speed is null."""
    return col(speed_col) > speed_limit


def find_violations(
    messages_df: DataFrame, speed_limit: int = SPEED_LIMIT
) -> DataFrame:
    """Return the readings above the speed limit. Redelivered messages are not deduplicated."""
    return parse_readings(messages_df).where(is_speeding(speed_limit))


def select_violation_plates(violations_df: DataFrame) -> DataFrame:
    """Select each violation's plate as a lookup key, keeping duplicates and nulls."""
    return violations_df.select(PLATE)


def clock_time() -> Column:
    """Return the event time parsed from the device timestamp, or null if it is invalid."""
    return wire_time(col("iottimestamp"))


def event_date() -> Column:
    """Return the UTC date of the event time, used to partition violations."""
    return utc_day(clock_time())


def filter_with_event_time(df: DataFrame) -> DataFrame:
    """Add the event time as ``clocked_at`` and drop rows where it is null."""
    return with_column_no_pushdown(df, "clocked_at", clock_time()).dropna(
        subset="clocked_at"
    )
