"""The keyed table that stores all violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.records.readings import event_date
from milepost.schemas import (
    PLATE,
    READING_FIELDS,
    STREAM_ORDER,
    VIOLATION_SCHEMA,
    VIOLATION_KEY,
)
from milepost.sources.commit_log import Batch
from milepost.sources.keyed_table import COMPACTION_THRESHOLD, KeyedTable

_SCHEMA = f"{VIOLATION_SCHEMA}, message_id BIGINT, shard_id STRING, arrived_at TIMESTAMP, stray_id BIGINT"


class ViolationTable(KeyedTable):
    """Violations deduplicated by plate and ``iottimestamp``, keeping the latest in stream order.

    If either is null, the message ID becomes part of the key, so the row is kept but never merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int | None = COMPACTION_THRESHOLD,
    ):
        keys = (*VIOLATION_KEY, "stray_id")
        super().__init__(
            spark, path, _SCHEMA, keys, STREAM_ORDER, compact_after, event_date()
        )

    def record(self, violations: DataFrame, batch: Batch) -> None:
        """Upsert a micro-batch exactly once, even if multiple applications share the table."""
        has_null_key = col(PLATE).isNull() | col("iottimestamp").isNull()
        keyed_df = violations.withColumn(
            "stray_id", when(has_null_key, col("message_id"))
        )
        self.changes.send(self._completed(keyed_df), batch)
        self._compact_if_due()

    def violations(self) -> DataFrame:
        """Return the current violations without the message lineage columns."""
        return self.read().select(*READING_FIELDS)
