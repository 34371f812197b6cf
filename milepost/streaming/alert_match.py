"""Reconcile the change and alert streams to check that stored violations were alerted on time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.functions.times import shift_timestamp
from milepost.operators.intervals import count_nearby, time_range
from milepost.operators.joins import lookup_join, union_all
from milepost.records.alerts import get_valid_alerts
from milepost.records.changes import INSERT, get_complete_changes
from milepost.records.readings import event_date
from milepost.schemas import VIOLATION_KEY
from milepost.scratch import cached
from milepost.streaming.job import StreamJob

_RECORD_SCHEMA = "envelope_id BIGINT, pos INT, licenseplate STRING, iottimestamp STRING"
_EVENT_FIELDS = ("received_at", "envelope_id", "pos", *VIOLATION_KEY)


def union_inserts_and_alerts(
    change_envelopes: DataFrame, alert_envelopes: DataFrame
) -> DataFrame:
    """Union inserts and valid alerts, flagged by ``is_alert``, as input to ``AlertStoreMatch``."""
    inserts = get_complete_changes(change_envelopes).where(col("event_name") == INSERT)
    return union_all(
        [
            df.select(*_EVENT_FIELDS, lit(is_alert).alias("is_alert"))
            for df, is_alert in (
                (inserts, False),
                (get_valid_alerts(alert_envelopes), True),
            )
        ]
    )


class AlertStoreMatch(StreamJob):
    """Counts each insert's matching alerts received within ``tolerance``, upserting to ``matches``.

    A stream-stream join would pair every retry of an insert with every retry of its alert, and
    delay unmatched inserts until the watermark passes. This job emits each insert immediately and
    recomputes its count when a batch has new events for its key. Either stream may lag arbitrarily.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, folder)
        self.matches = self._table(
            "matches",
            f"{_RECORD_SCHEMA}, alerts BIGINT, first_alert_at TIMESTAMP",
            ["envelope_id", "pos"],
        )
        self._events = self._table(
            "events",
            f"{_RECORD_SCHEMA}, received_at TIMESTAMP, is_alert BOOLEAN",
            [*_EVENT_FIELDS, "is_alert"],
            day=event_date(),
        )
        self._reach = tolerance

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = time_range(batch_df, "received_at")

        def filter_to_batch_range(events: DataFrame, margin: timedelta) -> DataFrame:
            earliest = shift_timestamp(min_ts, -margin)
            latest = shift_timestamp(max_ts, margin)
            return events.where(col("received_at").between(earliest, latest))

        history = self._events.lookup(batch_df.select(*VIOLATION_KEY), before=batch_id)
        with cached(
            batch_df.unionByName(filter_to_batch_range(history, 2 * self._reach))
        ) as events:
            inserts = filter_to_batch_range(events.where(~col("is_alert")), self._reach)
            alert_counts = count_nearby(
                inserts,
                events.where("is_alert"),
                VIOLATION_KEY,
                "received_at",
                self._reach,
            )
            joined_df = lookup_join(
                inserts, alert_counts, [*VIOLATION_KEY, "received_at"]
            )
            column_mapping = {"nearby": "alerts", "first_nearby": "first_alert_at"}
            self.matches.upsert(joined_df.withColumnsRenamed(column_mapping), batch_id)
        self._events.upsert(batch_df, batch_id)
