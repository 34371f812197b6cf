"""Reports about vehicles and their drivers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    trunc,
    when,
)

from milepost.functions.sms import sms_endpoint
from milepost.functions.times import WEEK, shift_timestamp, utc_day, window_start
from milepost.operators.joins import union_all
from milepost.operators.ranking import top_per_key
from milepost.operators.sequences import BlockedWindow
from milepost.records.passes import PASS_KEY, identified
from milepost.records.readings import (
    BATCH_DURATION,
    is_speeding,
    filter_with_event_time,
)
from milepost.records.registry import match_first_driver, with_first_driver
from milepost.schemas import DRIVER_FIELDS, PLATE, STREAM_ORDER
from milepost.scratch import materialize


def preview_batches(
    violations: DataFrame, registry: DataFrame, num_rows: int = 20
) -> DataFrame:
    """Return the first violations per five-second batch, with drivers and the batch total."""
    batch_start = window_start("arrived_at", BATCH_DURATION).alias("batch_start")
    batched = materialize(violations.select(batch_start, *STREAM_ORDER, PLATE, "speed"))
    totals = batched.groupBy("batch_start").agg(count("*").alias("batch_violations"))
    preview = top_per_key(batched, ["batch_start"], STREAM_ORDER, num_rows, "row_no")
    return with_first_driver(preview.join(totals, "batch_start"), registry).select(
        "batch_start",
        "row_no",
        "batch_violations",
        "message_id",
        PLATE,
        "speed",
        *DRIVER_FIELDS
    )


def rank_fastest_plates(
    violations: DataFrame, registry: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the fastest plates per state and week, breaking ties by highest violation count."""
    week = trunc(utc_day("clocked_at"), "week").alias("week")
    plates = filter_with_event_time(violations.dropna(subset="speed")).groupBy(
        "state", week, PLATE
    )
    plates = plates.agg(
        F.max("speed").alias("max_speed"), count("*").alias("violations")
    )
    order_by = [desc("max_speed"), desc("violations"), PLATE]
    ranked = top_per_key(plates, ["state", "week"], order_by, top_n, "place")
    return with_first_driver(ranked, registry).select(
        "state",
        "week",
        "place",
        PLATE,
        "max_speed",
        "violations",
        "first_name",
        "last_name",
    )


def find_frequent_offenders(
    violations: DataFrame, threshold: int = 5, period: timedelta = WEEK
) -> DataFrame:
    """Return plates with at least ``threshold`` violations in any window of length ``period``.

    Each violation emits +1 at its event time and -1 one period later, so the sliding-window count
    is a running sum regardless of how many violations a window contains.
    """

    def delta(ts: Column, change: int) -> Column:
        return struct(ts.alias("at"), lit(change).alias("change"))

    deltas = array(
        delta(col("clocked_at"), 1), delta(shift_timestamp("clocked_at", period), -1)
    )
    events = (
        filter_with_event_time(violations)
        .select(PLATE, inline(deltas))
        .groupBy(PLATE, "at")
    )
    events = events.agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("violations")
    )
    counts = BlockedWindow.over_time([PLATE], "at").running_sum(
        events, "load", col("change")
    )
    by_plate = counts.where(col("violations") > 0).groupBy(PLATE)
    return by_plate.agg(
        F.sum("violations").alias("violations"),
        F.max("load").alias("peak_load"),
        min_by("at", struct(-col("load"), "at")).alias("peak_at"),
        F.min(when(col("load") >= threshold, col("at"))).alias("flagged_at"),
    ).dropna(subset="flagged_at")


def build_daily_digest(violations: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize violations per phone and day across plates whose first driver has that phone."""
    fastest_first = struct(
        isnull("speed"), -col("speed").cast("bigint"), "clocked_at", PLATE, "speed"
    )
    daily = filter_with_event_time(violations).groupBy(
        PLATE, utc_day("clocked_at").alias("day")
    )
    daily = daily.agg(count("*").alias("rows"), F.min(fastest_first).alias("worst"))
    with_phone = match_first_driver(daily, registry).dropna(subset="myphone")
    by_phone_day = with_phone.groupBy(
        sms_endpoint(col("myphone")).alias("endpoint"), "day"
    )
    worst = F.min("worst")
    return by_phone_day.agg(
        F.sum("rows").alias("violations"),
        sort_array(collect_list(PLATE)).alias("plates"),
        worst["speed"].alias("worst_speed"),
        worst[PLATE].alias("worst_plate"),
        worst["clocked_at"].alias("worst_time"),
    )


def count_monthly_offences(sources: Sequence[DataFrame]) -> DataFrame:
    """Count offences per plate and month, deduplicated across sources."""
    combined = union_all(
        [source.select(PLATE, "iottimestamp", "speed") for source in sources]
    )
    offences = identified(combined.where(is_speeding())).groupBy(*PASS_KEY)
    offences = offences.agg(F.max("speed").alias("speed"))
    monthly = offences.groupBy(
        PLATE, trunc(utc_day("clocked_at"), "month").alias("month")
    )
    monthly = monthly.agg(
        count("*").alias("offences"), F.max("speed").alias("max_speed")
    )
    running_total = F.sum("offences").over(Window.partitionBy(PLATE).orderBy("month"))
    return monthly.withColumn("offences_to_date", running_total)
