"""Data quality reports for devices, payloads, shards and phone numbers."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    lower,
    min_by,
    octet_length,
    schema_of_variant,
    sha2,
    struct,
    try_parse_json,
    unhex,
    when,
)

from milepost.functions.geo import has_position
from milepost.functions.numbers import lenient_int
from milepost.functions.payloads import payload_text
from milepost.functions.sms import clean_endpoint, sms_endpoint
from milepost.functions.times import utc_day, window_start
from milepost.operators.columns import with_column_no_pushdown
from milepost.operators.sequences import BlockedWindow
from milepost.records.readings import (
    BATCH_DURATION,
    clock_time,
    filter_with_event_time,
    parse_raw_readings,
)
from milepost.schemas import DEVICE, PLATE, READING_KEYS


def summarize_device_quality(messages: DataFrame) -> DataFrame:
    """Count messages, unparseable payloads, missing values and redeliveries per device."""
    is_readable = col("readable")
    checks = {
        "unreadable": ~is_readable,
        "no_plate": is_readable & (coalesce(PLATE, lit("")) == ""),
        "no_time": is_readable & clock_time().isNull(),
        "no_position": is_readable & ~has_position(),
        "no_speed": is_readable & lenient_int(col("speed")).isNull(),
    }
    # Compare payloads by hash to avoid shuffling their full contents.
    digest = unhex(sha2("payload", 256)).alias("digest")
    flagged = parse_raw_readings(messages).withColumns(checks)
    payload_counts = flagged.groupBy(DEVICE, digest, *checks).count()
    num_copies = col("count")
    return payload_counts.groupBy(DEVICE).agg(
        F.sum(num_copies).alias("messages"),
        *[F.sum(num_copies * col(check).cast("int")).alias(check) for check in checks],
        F.sum(when(isnull("digest"), 0).otherwise(num_copies - 1)).alias("redelivered"),
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Profile top-level payload keys by JSON type, flagging whether each pair is ``expected``."""
    parsed = try_parse_json(payload_text(col("payload")))
    entries = explode(parsed.try_cast("map<string,variant>")).alias("json_key", "value")
    exploded = messages.select(DEVICE, "arrived_at", entries)
    exploded = with_column_no_pushdown(exploded, "kind", schema_of_variant("value"))
    variant_type = col("kind")
    json_type = (
        when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "number")
        .otherwise("null")
    )
    key_stats = exploded.groupBy("json_key", json_type.alias("json_type")).agg(
        count("*").alias("messages"),
        count_distinct(DEVICE).alias("devices"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    is_expected = col("json_key").isin(*READING_KEYS) & (col("json_type") == "string")
    return key_stats.withColumn("expected", is_expected)


def summarize_shard_load(
    messages: DataFrame, batch_duration: timedelta = BATCH_DURATION
) -> DataFrame:
    """Compute volume, share of daily messages and peak batch per shard and arrival day."""
    batches = messages.groupBy(
        "shard_id", window_start("arrived_at", batch_duration).alias("start")
    )
    batches = batches.agg(
        count("*").alias("size"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("bytes"),
    )
    daily = batches.groupBy("shard_id", utc_day("start").alias("day")).agg(
        F.sum("size").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("size").alias("peak_messages"),
        min_by("start", struct(-col("size"), "start")).alias("peak_start"),
    )
    share = col("messages") / F.sum("messages").over(Window.partitionBy("day"))
    return daily.withColumn("day_share", share).select(
        "shard_id",
        "day",
        "messages",
        "payload_bytes",
        "day_share",
        "peak_messages",
        "peak_start",
    )


def find_stuck_sensor_runs(readings: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings with the same speed per device."""
    speeds = filter_with_event_time(readings.dropna(subset="speed")).select(
        DEVICE, "clocked_at", "speed"
    )
    device_window = BlockedWindow.over_time([DEVICE], "clocked_at", "speed")
    runs = device_window.runs(speeds.distinct(), "speed", "clocked_at", min_length)
    return runs.select(DEVICE, "run_start", "run_end", "speed", "run_length")


def normalize_phone_numbers(registry: DataFrame) -> DataFrame:
    """Normalize each phone number to an SMS endpoint and mark it as ok, repaired or invalid."""
    phones = registry.dropna(subset="myphone").groupBy("myphone")
    phones = phones.agg(count_distinct(PLATE).alias("plates"))
    status = (
        when(isnull("endpoint"), "invalid")
        .when(col("endpoint") == sms_endpoint(col("myphone")), "ok")
        .otherwise("repaired")
    )
    cleaned = phones.withColumn("endpoint", clean_endpoint(col("myphone")))
    return cleaned.select("myphone", "endpoint", status.alias("status"), "plates")
