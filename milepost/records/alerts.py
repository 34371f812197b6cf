"""Encode, decode and send alerts: violations enriched with driver details for SMS delivery."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from milepost.functions.payloads import (
    decode_base64,
    first_missing_key,
    parse_json_object,
    payload_bytes,
    payload_text,
    random_partition_key,
    row_to_json,
)
from milepost.functions.sms import COUNTRY_PREFIX, format_alert_message, sms_endpoint
from milepost.operators.columns import with_column_no_pushdown, with_json_fields
from milepost.records import envelopes
from milepost.schemas import ALERT_KEYS, SIGHTING_KEYS

DEFAULT_TOPIC = "speed-alerts"
ALERT_MESSAGE_SCHEMA = (
    "key STRING, value BINARY, message_id BIGINT, arrived_at TIMESTAMP"
)

MAX_CONCURRENT_SENDS = 16

Sender = Callable[[str, str, str], object]
"""A callable that takes an endpoint, a message and an idempotency key, and raises on failure.

It must be thread-safe. After a failure, a message may be retried with the same key.
"""

# Schema for extracting the base64 payload from an alert feed record.
_RECORD_SCHEMA = "kinesis STRUCT<data: STRING>"
# Alert keys are validated in this order; the first missing key is reported.
_VALIDATION_ORDER = (
    "iottimestamp",
    "first_name",
    "last_name",
    *SIGHTING_KEYS,
    "myphone",
)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize alerts as UTF-8 JSON, with a random partition key and source message metadata."""
    value = payload_bytes(row_to_json(ALERT_KEYS))
    return alerts.select(
        random_partition_key().alias("key"),
        value.alias("value"),
        "message_id",
        "arrived_at",
    )


def decode_envelopes(alert_envelopes: DataFrame) -> DataFrame:
    """Explode envelopes and decode each record into the ten alert fields, as strings.

    ``status`` is ``ok``, ``no_data``, ``unreadable`` or ``missing_field``; for the last, the column
    ``missing_field`` names the key. See ``envelopes.explode_records`` for envelopes without records.
    """
    data = parse_json_object(col("raw"), _RECORD_SCHEMA)["kinesis"]["data"]
    records = with_column_no_pushdown(
        envelopes.explode_records(alert_envelopes), "data", data
    )
    return _decode(records, decode_base64(col("data")))


def decode_messages(alert_messages: DataFrame) -> DataFrame:
    """Decode the main job's output like ``decode_envelopes``, with one envelope per alert."""
    records = alert_messages.select(
        col("message_id").alias("envelope_id"),
        col("arrived_at").alias("received_at"),
        lit(False).alias("broken"),
        lit(0).alias("pos"),
        payload_text(col("value")).alias("raw"),
        col("value").alias("data"),
    )
    return _decode(records, col("data"))


def get_valid_alerts(alert_envelopes: DataFrame) -> DataFrame:
    """Return the records that decode successfully with all ten fields."""
    return decode_envelopes(alert_envelopes).where(envelopes.is_ok())


def build_notifications(alerts: DataFrame) -> DataFrame:
    """Add the SMS ``endpoint`` and ``message`` columns to valid alerts."""
    return alerts.withColumns(
        {"endpoint": sms_endpoint(col("myphone")), "message": format_alert_message()}
    )


def subscriptions(alerts: DataFrame, topic: str) -> DataFrame:
    """Return one subscription per alerted phone, timestamped with its earliest alert."""
    by_endpoint = alerts.groupBy(sms_endpoint(col("myphone")).alias("endpoint"))
    return by_endpoint.agg(F.min("received_at").alias("subscribed_at")).select(
        lit(topic).alias("topic"), lit("sms").alias("protocol"), "*"
    )


def send_notifications(
    notifications: DataFrame, sender: Sender, at_once: int = MAX_CONCURRENT_SENDS
) -> DataFrame:
    """Send notifications on up to ``at_once`` threads per task, adding ``status`` and ``error``.

    The idempotency key combines ``envelope_id`` and ``pos``. Every action on the result resends
    the notifications, so write it once and read from that output.
    """

    def try_send(endpoint: str, message: str, envelope_id: int, pos: int) -> str | None:
        try:
            sender(endpoint, message, f"{envelope_id}:{pos}")
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    def send_chunk(chunk: pd.DataFrame) -> pd.Series:
        columns = (
            chunk[name] for name in ("endpoint", "message", "envelope_id", "pos")
        )
        return pd.Series(list(map(try_send, *columns)), index=chunk.index, dtype=object)

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                chunks = [batch.iloc[offset::at_once] for offset in range(at_once)]
                yield batch.assign(error=pd.concat(pool.map(send_chunk, chunks)))

    results = notifications.mapInPandas(
        send_partition,
        StructType([*notifications.schema, StructField("error", StringType())]),
    )
    return results.withColumn(
        "status", when(isnull("error"), "sent").otherwise("failed")
    )


def dry_run_sender(endpoint: str, message: str, key: str) -> None:
    """Validate that the number is ten ASCII digits, as a gateway would, without sending."""
    number = endpoint.removeprefix(COUNTRY_PREFIX)
    if not (len(number) == 10 and number.isascii() and number.isdigit()):
        raise ValueError("not a ten-digit number")


def _decode(records: DataFrame, payload: Column) -> DataFrame:
    alerts = with_json_fields(records, payload_text(payload), ALERT_KEYS)
    is_readable = col("readable")
    alerts = alerts.withColumn(
        "missing_field", when(is_readable, first_missing_key(_VALIDATION_ORDER))
    )
    error_status = (
        when(isnull("data"), "no_data")
        .when(~is_readable, "unreadable")
        .when(isnotnull("missing_field"), "missing_field")
    )
    return envelopes.with_status(alerts, error_status).drop("data", "readable")
