"""Text message notifications for alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from milepost.records import alerts
from milepost.sources.keyed_table import KeyedTable
from milepost.streaming.envelope_job import EnvelopeJob

_OUTBOX_SCHEMA = "envelope_id BIGINT, pos INT, endpoint STRING, message STRING, status STRING, error STRING"


class SubscriptionTable(KeyedTable):
    """Stores one subscription per topic and phone number, timestamped by its earliest alert.

    Rows are deduplicated on read, keeping the earliest, so upserts need no lookup.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "topic STRING, protocol STRING, endpoint STRING, subscribed_at TIMESTAMP"
        )
        earliest_first = -unix_micros("subscribed_at")
        super().__init__(spark, path, schema, ["topic", "endpoint"], [earliest_first])


class Notifier(EnvelopeJob):
    """Subscribes each valid alert's phone number and sends it a notification through ``sender``.

    Every attempt is recorded in ``outbox`` as sent or failed, and a failure does not stop other
    sends. A batch is never resent once its outbox is written; an interrupted batch is retried with
    the same idempotency keys. ``at_once`` limits the number of concurrent sends per task.

    ``decode`` reads envelopes by default. To consume the main job's alert folder directly, pass
    ``alerts.decode_messages``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender: alerts.Sender,
        topic: str = alerts.DEFAULT_TOPIC,
        decode: Callable[[DataFrame], DataFrame] = alerts.decode_envelopes,
        at_once: int = alerts.MAX_CONCURRENT_SENDS,
    ):
        super().__init__(spark, folder)
        self.outbox = self._log("outbox", _OUTBOX_SCHEMA)
        self.subscriptions = SubscriptionTable(spark, f"{self.folder}/subscriptions")
        self._sender = sender
        self._topic = topic
        self._decode = decode
        self._at_once = at_once

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._decode(stream)

    def write_usable(self, records: DataFrame, batch_id: int) -> None:
        self.subscriptions.upsert(alerts.subscriptions(records, self._topic), batch_id)
        notifications = alerts.build_notifications(records).select(
            "envelope_id", "pos", "endpoint", "message"
        )
        self.outbox.append(
            alerts.send_notifications(notifications, self._sender, self._at_once),
            batch_id,
        )
