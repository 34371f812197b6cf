"""Streaming deduplication of redelivered readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from milepost.records.readings import find_violations
from milepost.schemas import READING_FIELDS, STREAM_ORDER, VIOLATION_SCHEMA
from milepost.streaming.job import StreamJob


def deduplicate_by_arrival(
    stream: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Keep the first message per key in stream order. Requires update output mode.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates to one
    task. An aggregation keeps the earliest row and combines duplicates before the shuffle. It emits
    a key whenever a batch updates it; the key is new if all its rows have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*keys)
    aggregated = grouped.agg(
        F.min(struct(*STREAM_ORDER, *value_cols)).alias("_first"),
        (F.min("_batch") == F.max("_batch")).alias("_is_new"),
    )
    return aggregated.where("_is_new").select(*keys, "_first.*")


class DistinctViolations(StreamJob):
    """Appends each distinct violation to ``violations`` once, however late a duplicate arrives.

    This guarantee rules out a watermark, so the state holds one entry per distinct violation.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.violations = self._log("violations", VIOLATION_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_arrival(find_violations(stream), READING_FIELDS)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.violations.append(batch, batch_id)
