"""The main streaming job: detect violations in device messages, store them and send alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.records import edits, registry
from milepost.records.alerts import ALERT_MESSAGE_SCHEMA, encode_alerts
from milepost.records.readings import SPEED_LIMIT, find_violations
from milepost.schemas import ALERT_FIELDS, DRIVER_SCHEMA, STREAM_ORDER, VIOLATION_SCHEMA
from milepost.sources.streams import MessageSink
from milepost.sources.violation_table import ViolationTable
from milepost.streaming.job import StreamJob

TableLoader = Callable[[], DataFrame]
"""Loads the current contents of a table on each call."""


class ViolationRecorder(StreamJob):
    """Upserts every violation into a keyed table, by default one in the job's directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: ViolationTable | None = None,
        limit: int = SPEED_LIMIT,
    ):
        super().__init__(spark, folder)
        self.table = table or ViolationTable(spark, f"{self.folder}/violations")
        self.limit = limit

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return find_violations(stream_df, self.limit)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.record(batch_df, self.identify(batch_id))


class SpeedingAlerts(ViolationRecorder):
    """Stores every violation, then alerts the first driver registered to its plate, if any.

    The registry is reloaded for each batch, so changes apply without a restart. Alerts go to the
    ``alerts`` sink, by default a commit log in the job's directory. ``preview`` is the number of
    violations to print per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_registry: TableLoader,
        table: ViolationTable | None = None,
        alerts: MessageSink | None = None,
        limit: int = SPEED_LIMIT,
        preview: int = 0,
    ):
        super().__init__(spark, folder, table, limit)
        self.alerts = alerts or self._log("alerts", ALERT_MESSAGE_SCHEMA)
        self._load_registry = load_registry
        self._preview = preview

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        drivers = registry.filter_by_violation_plates(self._load_registry(), batch_df)
        alerts = registry.match_first_driver(batch_df, drivers)
        self.alerts.send(encode_alerts(alerts), self.identify(batch_id))
        if self._preview:
            preview_df = registry.with_first_driver(batch_df, drivers).orderBy(
                *STREAM_ORDER
            )
            preview_df.select(*ALERT_FIELDS).show(self._preview, truncate=False)


class LiveRegistryAlerts(StreamJob):
    """Alerts the plate's driver as of each message's arrival time, using the registry change log.

    Unlike a lookup in the current registry, this as-of join gives the same alerts regardless of
    processing lag.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_registry: TableLoader,
        load_changes: TableLoader,
    ):
        super().__init__(spark, folder)
        schema = (
            f"message_id BIGINT, {VIOLATION_SCHEMA}, {DRIVER_SCHEMA}, change_id BIGINT"
        )
        self.alerts = self._log("alerts", schema)
        self._load_registry = load_registry
        self._load_changes = load_changes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return find_violations(stream_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = edits.with_driver_as_of(
            batch_df,
            self._load_registry(),
            self._load_changes(),
            "arrived_at",
            ["message_id"],
        )
        self.alerts.append(enriched_df.where("matched"), batch_id)
