"""Device monitoring: message counts and inactivity detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
)

from milepost.functions.times import micros, micros_between, window_index
from milepost.operators.intervals import time_range
from milepost.operators.joins import lookup_join
from milepost.operators.sequences import take_first_rows
from milepost.schemas import DEVICE, STREAM_ORDER
from milepost.scratch import cached
from milepost.sources.keyed_table import DELETED
from milepost.streaming.job import StreamJob


class ReceivedCounts(StreamJob):
    """Tracks each device's message count in ``counts``, and when it reached ``expected_count``.

    If ``expected_count`` is 0, no device is ever marked complete.
    """

    def __init__(self, spark: SparkSession, folder: str, expected_count: int = 10):
        super().__init__(spark, folder)
        schema = "client_id STRING, n_received BIGINT, complete BOOLEAN, completed_at TIMESTAMP"
        self.counts = self._table("counts", schema, [DEVICE])
        self._expected = expected_count

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(DEVICE, *STREAM_ORDER)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.counts.lookup(batch.select(DEVICE), before=batch_id)
        devices = lookup_join(batch.groupBy(DEVICE).count(), stored, [DEVICE], "left")
        devices = devices.fillna({"n_received": 0})
        if self._expected:
            # A device with n messages remaining completes on its n-th message in this batch.
            devices = devices.withColumn("place", self._expected - col("n_received"))
            devices = lookup_join(
                devices, self._first_messages(batch), [DEVICE, "place"], "left"
            )
            devices = devices.withColumn(
                "completed_at", coalesce("completed_at", "arrived_at")
            )
        totals = {
            "n_received": col("n_received") + col("count"),
            "complete": isnotnull("completed_at"),
        }
        self.counts.upsert(devices.withColumns(totals), batch_id)

    def _first_messages(self, batch: DataFrame) -> DataFrame:
        numbered = take_first_rows(
            batch, [DEVICE], STREAM_ORDER, self._expected, "place"
        )
        return numbered.select(DEVICE, col("place").cast("bigint"), "arrived_at")


class DeviceSilences(StreamJob):
    """Records each period of device inactivity longer than ``limit`` in ``silences``.

    A gap is opened with a null ``resumed_at`` once the stream's latest arrival is more than
    ``limit`` past the device's last message, and is closed when the device resumes. A late message
    from a lagging shard splits or retracts the gap it falls in, so processing order does not matter.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self.silences = self._table(
            "silences",
            "client_id STRING, silent_from TIMESTAMP, resumed_at TIMESTAMP",
            [DEVICE, "silent_from"],
        )
        self._heard = self._table(
            "heard",
            "client_id STRING, first_heard TIMESTAMP, silent_from TIMESTAMP, reported BOOLEAN",
            [DEVICE],
        )
        self._limit = limit

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(DEVICE, "arrived_at")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_find_session_gaps(self._spells(batch, batch_id))) as gaps:
            _, latest_arrival = time_range(gaps, "silent_from")
            gap_micros = micros_between(
                "silent_from", coalesce("resumed_at", latest_arrival)
            )
            exceeds_limit = gap_micros > micros(self._limit)
            end_changed = ~col("resumed_at").eqNullSafe(col("reported_end"))
            is_changed = (exceeds_limit != col("reported")) | (
                exceeds_limit & end_changed
            )
            self.silences.upsert(
                gaps.where(is_changed).withColumn(DELETED, ~exceeds_limit), batch_id
            )
            open_gaps = gaps.where(
                isnull("resumed_at") & (col("heard_in_batch") | is_changed)
            )
            self._heard.upsert(
                open_gaps.withColumn("reported", exceeds_limit), batch_id
            )

    def _spells(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return new and stored activity sessions, each from ``heard_from`` to ``silent_from``.

        A device's history is treated as one session unless a late message falls within it; only
        then is ``silences`` read.
        """
        # A gap over the limit cannot fit in a limit-length window, so min and max arrival suffice.
        new_sessions = batch.groupBy(
            DEVICE, window_index("arrived_at", self._limit).alias("slot")
        ).agg(
            F.min("arrived_at").alias("heard_from"),
            F.max("arrived_at").alias("silent_from"),
        )
        stored = self._heard.read(before=batch_id).withColumn("reported_end", lit(None))
        late_devices = lookup_join(new_sessions.drop("silent_from"), stored, [DEVICE])
        late_devices = late_devices.where(
            col("heard_from") < col("silent_from")
        ).select(DEVICE)
        if not late_devices.isEmpty():
            closed_gaps = self.silences.lookup(late_devices, before=batch_id).dropna(
                subset="resumed_at"
            )
            closed_gaps = closed_gaps.withColumnRenamed("resumed_at", "reported_end")
            closed_gaps = closed_gaps.withColumn("reported", lit(True))
            stored = stored.unionByName(closed_gaps, allowMissingColumns=True)
        prev_gap_end = lag("reported_end").over(_device_window().orderBy("silent_from"))
        start = coalesce(prev_gap_end, F.min("first_heard").over(_device_window()))
        return new_sessions.unionByName(
            stored.withColumn("heard_from", start), allowMissingColumns=True
        )


def _find_session_gaps(sessions: DataFrame) -> DataFrame:
    """Pair each session end with ``resumed_at``, the earliest start of any session ending later."""
    session_ends = sessions.groupBy(DEVICE, "silent_from").agg(
        F.min("heard_from").alias("heard_from"),
        F.max("slot").alias("slot"),
        F.max("reported").eqNullSafe(True).alias("reported"),
        F.max("reported_end").alias("reported_end"),
    )
    later_window = (
        _device_window()
        .orderBy(desc("silent_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return session_ends.withColumns(
        {
            "resumed_at": F.min("heard_from").over(later_window),
            "first_heard": F.min("heard_from").over(_device_window()),
            "heard_in_batch": count("slot").over(_device_window()) > 0,
        }
    )


def _device_window() -> WindowSpec:
    return Window.partitionBy(DEVICE)
