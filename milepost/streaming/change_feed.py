"""Storage jobs that produce, archive and replicate the violation table's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.records import changes, envelopes
from milepost.records.archive import format_archive_line
from milepost.records.readings import event_date, find_violations
from milepost.schemas import (
    ENVELOPE_SCHEMA,
    READING_FIELDS,
    VIOLATION_SCHEMA,
    VIOLATION_KEY,
)
from milepost.sources.violation_table import ViolationTable
from milepost.streaming.envelope_job import EnvelopeJob
from milepost.streaming.job import StreamJob


class ChangeCapture(StreamJob):
    """Upserts violations into ``table`` and writes the changes to ``feed``, excluding no-ops.

    Each feed row holds the change both as typed columns and as the envelope that ``Archiver`` and
    ``Replica`` read. Violations with a null key column are dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = ViolationTable(spark, f"{self.folder}/violations")
        self.feed = self._log(
            "feed",
            f"message_id BIGINT, event_name STRING, old_speed INT, {VIOLATION_SCHEMA}, {ENVELOPE_SCHEMA}",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return find_violations(stream).dropna(subset=VIOLATION_KEY)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.table.lookup(batch.select(*VIOLATION_KEY), before=batch_id)
        change_events = changes.with_envelope(changes.find_changes(batch, stored))
        self._side_by_side(
            lambda: self.feed.append(change_events, batch_id),
            lambda: self.table.upsert(batch, batch_id),
        )


class Archiver(EnvelopeJob):
    """Appends each complete change record to ``archive`` as a JSON line, excluding deletes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = self._log("archive", "line STRING", "text")

    def transform(self, stream: DataFrame) -> DataFrame:
        # The batch is cached for all outputs, so keep raw text only for the rejects that need it.
        raw = when(~envelopes.is_ok(), col("raw")).alias("raw")
        records = changes.decode_envelopes(stream)
        return records.select("envelope_id", "pos", "status", raw, *READING_FIELDS)

    def write_usable(self, records: DataFrame, batch_id: int) -> None:
        self.archive.append(
            records.select(format_archive_line().alias("line")), batch_id
        )


class Replica(EnvelopeJob):
    """Replicates the violation table to ``copy``, tolerating out-of-order and redelivered changes.

    For each key, the change with the highest sequence number is applied. Load a snapshot into
    ``copy`` before the first run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.copy = self._table(
            "copy",
            f"{VIOLATION_SCHEMA}, sequence DECIMAL(38,0), envelope_id BIGINT, pos INT",
            VIOLATION_KEY,
            version=changes.CHANGE_ORDER,
            day=event_date(),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return changes.to_replica_operations(changes.decode_envelopes(stream))

    def write_usable(self, records: DataFrame, batch_id: int) -> None:
        self.copy.upsert(records, batch_id)
