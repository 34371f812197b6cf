"""Timestamp repair for device clocks that were reset, ran ahead or used a nonstandard format."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    percentile_approx,
    regexp_replace,
    rpad,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)

from milepost.functions.numbers import lenient_int
from milepost.functions.times import (
    micros,
    micros_between,
    utc_day,
    wire_time,
    wire_timestamp,
)
from milepost.operators.joins import lookup_join
from milepost.records.readings import clock_time, parse_raw_readings
from milepost.schemas import DEVICE, READING_FIELDS
from milepost.scratch import materialize

MAX_CLOCK_LEAD = timedelta(seconds=60)

# Number of valid readings at which a device's lag and the fleet-wide lag are weighted equally.
_PRIOR_READINGS = 20
# Minimum daily readings and maximum interquartile range for a clock offset to count as stable.
_STEADY_READINGS = 5
_STEADY_SPREAD = timedelta(seconds=2)
_PRECISION = 1000


def repair_clocks(messages: DataFrame) -> DataFrame:
    """Parse every JSON object into a reading and repair its ``iottimestamp``.

    The original value is kept as ``sent_timestamp`` and parsed from any supported format into
    ``clock_time``. ``fault`` is the first match among ``missing``, ``reset`` (before 1971),
    ``ahead`` (more than ``MAX_CLOCK_LEAD`` after arrival), ``format`` and ``none``. For the first
    three, ``repaired_time`` is estimated as the arrival time minus the device's typical lag. If a
    faulty clock has a stable offset for the day, that offset is corrected instead, which also
    handles delayed messages. Redelivered duplicates use their first arrival time, so they all get
    the same timestamp.
    """
    readings = materialize(_with_clock_faults(messages))
    lag = micros_between("clock_time", "first_arrival")
    first_deliveries = readings.where(col("arrived_at") == col("first_arrival"))
    has_valid_clock = col("fault").isin("none", "format")
    valid_readings = first_deliveries.where(has_valid_clock)
    median_lag = greatest(percentile_approx(lag, 0.5, _PRECISION), lit(0))
    fleet_lag = valid_readings.agg(median_lag).first()[0]
    device_weight = count("*") / (count("*") + _PRIOR_READINGS)
    # Average in log space so that a few delayed messages don't dominate a low-volume device's lag.
    smoothed_lag = expm1(
        device_weight * log1p(median_lag) + (1 - device_weight) * log1p(lit(fleet_lag))
    )
    device_lags = valid_readings.groupBy(DEVICE).agg(
        F.round(smoothed_lag).cast("long").alias("usual_lag")
    )

    offset_keys = [DEVICE, "fault", "arrival_day"]
    quartiles = percentile_approx(lag, [0.25, 0.5, 0.75], _PRECISION)
    is_stable = (count("*") >= _STEADY_READINGS) & (
        quartiles[2] - quartiles[0] <= micros(_STEADY_SPREAD)
    )
    faulty_readings = first_deliveries.where(col("fault").isin("reset", "ahead"))
    offsets = faulty_readings.groupBy(*offset_keys).agg(
        when(is_stable, quartiles[1]).alias("offset")
    )

    expected_arrival = least(
        unix_micros("first_arrival"), unix_micros("clock_time") + col("offset")
    )
    estimated_time = timestamp_micros(
        expected_arrival - coalesce("usual_lag", lit(fleet_lag))
    )
    repaired_time = when(has_valid_clock, col("clock_time")).otherwise(estimated_time)
    joined = lookup_join(
        lookup_join(readings, device_lags, [DEVICE], "left"),
        offsets,
        offset_keys,
        "left",
    )
    column_updates = {
        "sent_timestamp": col("iottimestamp"),
        "iottimestamp": wire_timestamp(repaired_time),
        "repaired_time": repaired_time,
        "speed": lenient_int(col("speed")),
    }
    metadata_columns = ("message_id", "shard_id", DEVICE, "arrived_at")
    repair_columns = ("sent_timestamp", "clock_time", "fault", "repaired_time")
    return joined.withColumns(column_updates).select(
        *metadata_columns, *READING_FIELDS, *repair_columns
    )


def parse_device_timestamp(text: Column) -> Column:
    """Parse the wire format, its ISO 8601 UTC variant, or epoch seconds, millis or micros."""
    normalized = regexp_replace(text, r"\A(.{10})T(.*)Z\z", "$1 $2")
    is_epoch = text.rlike(r"\A\d{10}(?:\d{3}){0,2}\z")
    from_epoch = timestamp_micros(rpad(text, 16, "0").try_cast("long"))
    return when(is_epoch, from_epoch).otherwise(wire_time(normalized))


def _with_clock_faults(messages: DataFrame) -> DataFrame:
    derived_columns = {
        "payload": unhex(sha2("payload", 256)),
        "clock_time": parse_device_timestamp(col("iottimestamp")),
    }
    readings = materialize(
        parse_raw_readings(messages).where("readable").withColumns(derived_columns)
    )
    dedup_keys = [DEVICE, "payload"]
    first_arrivals = readings.groupBy(*dedup_keys).agg(
        F.min("arrived_at").alias("first_arrival")
    )
    fault = (
        when(isnull("clock_time"), "missing")
        .when(col("clock_time") < expr("TIMESTAMP '1971-01-01 00:00:00Z'"), "reset")
        .when(
            micros_between("first_arrival", "clock_time") > micros(MAX_CLOCK_LEAD),
            "ahead",
        )
        .when(clock_time().isNull(), "format")
        .otherwise("none")
    )
    fault_columns = {"fault": fault, "arrival_day": utc_day("first_arrival")}
    return (
        lookup_join(readings, first_arrivals, dedup_keys)
        .withColumns(fault_columns)
        .drop("payload")
    )
