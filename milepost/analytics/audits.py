"""Alert delivery audits: topic fan-out, recipient correctness and funnel drop-off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from milepost.functions.payloads import first_missing_key
from milepost.functions.sms import is_ten_digits, sms_endpoint
from milepost.functions.times import utc_day
from milepost.operators.joins import lookup_join
from milepost.operators.sequences import BlockedWindow
from milepost.records.edits import with_edit_as_of
from milepost.records.readings import is_speeding, filter_with_event_time
from milepost.records.registry import with_first_driver
from milepost.schemas import DRIVER_FIELDS, PLATE, READING_KEYS
from milepost.scratch import materialize


def estimate_topic_fanout(alerts: DataFrame) -> DataFrame:
    """Count the messages each phone would receive if all alerts were published to one topic.

    A phone subscribes at its first alert and receives every later alert. ``foreign_messages``
    counts those intended for other phones, without generating a row per delivery.
    """
    order_by = ("received_at", "envelope_id", "pos")
    endpoint = sms_endpoint(col("myphone")).alias("endpoint")
    published = materialize(
        alerts.where(is_ten_digits(col("myphone"))).select(endpoint, *order_by)
    )
    numbered = BlockedWindow.balanced(published, [], *order_by).number(
        published, "place"
    )
    received_count = published.count() - F.min("place") + 1
    return numbered.groupBy("endpoint").agg(
        F.min("received_at").alias("subscribed_at"),
        count("*").alias("own_messages"),
        (received_count - count("*")).alias("foreign_messages"),
    )


def audit_alert_recipients(
    alerts: DataFrame, registry: DataFrame, changes: DataFrame
) -> DataFrame:
    """Validate each timestamped alert's recipient against the registry as of its event time.

    ``verdict`` is ``right_phone``, ``wrong_phone`` or ``unregistered``.
    """
    sent = filter_with_event_time(alerts).select(
        "envelope_id", "pos", PLATE, "myphone", "clocked_at"
    )
    enriched = with_edit_as_of(
        materialize(sent), changes, "clocked_at", ["envelope_id", "pos"]
    )
    for flag, join_keys in (
        ("plate_listed", [PLATE]),
        ("phone_listed", [PLATE, "myphone"]),
    ):
        registered = registry.select(*join_keys).distinct().withColumn(flag, lit(True))
        enriched = lookup_join(enriched, registered, join_keys, "left")

    unedited = isnull("change_id")
    had_phone = (col("new_driver.myphone") == col("myphone")) | unedited & col(
        "phone_listed"
    )
    had_driver = isnotnull("new_driver") | unedited & col("plate_listed")
    verdict = when(had_phone, "right_phone").when(had_driver, "wrong_phone")
    audited = enriched.withColumn("verdict", verdict.otherwise("unregistered"))
    return audited.select(
        "envelope_id", "pos", PLATE, "myphone", "change_id", "verdict"
    )


def compute_alert_funnel(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the messages that reach each stage of the SMS alert funnel, per arrival day.

    Each stage is a subset of the previous one: ``violations``, ``matched`` (has a driver),
    ``complete`` (has all required fields) and ``dialable`` (phone number is valid as stored).
    """
    has_all_keys = first_missing_key(READING_KEYS).isNull().alias("whole")
    speeding_plate = when(is_speeding(), col(PLATE)).alias(PLATE)
    counts = readings.groupBy(
        utc_day("arrived_at").alias("day"), speeding_plate, has_all_keys
    ).agg(count("*").alias("messages"), count_if(is_speeding()).alias("violations"))
    is_complete = col("whole") & first_missing_key(DRIVER_FIELDS).isNull()
    stage_conditions = {
        "matched": col("matched"),
        "complete": is_complete,
        "dialable": is_complete & is_ten_digits(col("myphone")),
    }
    stage_counts = [
        F.sum(when(condition, col("violations")).otherwise(0)).alias(stage)
        for stage, condition in stage_conditions.items()
    ]
    by_day = with_first_driver(counts, registry).groupBy("day")
    return by_day.agg(
        F.sum("messages").alias("messages"),
        F.sum("violations").alias("violations"),
        *stage_counts
    )
