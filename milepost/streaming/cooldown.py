"""Alert throttling, so that a driver is not texted at every device along the road."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from milepost.functions.times import shift_timestamp, window_index
from milepost.operators.intervals import spaced_instants
from milepost.operators.joins import lookup_join
from milepost.records import registry
from milepost.records.readings import find_violations
from milepost.schemas import PLATE, STREAM_ORDER
from milepost.scratch import cached
from milepost.streaming.alerting import TableLoader
from milepost.streaming.job import StreamJob


class AlertCooldown(StreamJob):
    """Appends at most one violation per registered plate and ``cooldown`` period to ``sent``.

    The cooldown starts at the arrival time of the last sent violation. Suppressed violations do
    not extend it, and are counted in the next sent violation's ``suppressed_before``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_registry: TableLoader,
        cooldown: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.sent = self._log(
            "sent",
            "message_id BIGINT, licenseplate STRING, arrived_at TIMESTAMP, speed INT, "
            "suppressed_before BIGINT",
        )
        self._waits = self._table(
            "waits",
            "licenseplate STRING, sent_at TIMESTAMP, suppressed BIGINT",
            [PLATE],
        )
        self._load_registry = load_registry
        self._wait = cooldown

    def transform(self, stream: DataFrame) -> DataFrame:
        return find_violations(stream).select(PLATE, *STREAM_ORDER, "speed")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        plates = registry.get_registered_plates(
            registry.filter_by_violation_plates(self._load_registry(), batch)
        )
        cooldowns = self._waits.lookup(batch.select(PLATE), before=batch_id)
        plate_state = lookup_join(plates, cooldowns, [PLATE], "left").fillna(
            {"suppressed": 0}
        )
        candidates = lookup_join(batch, plate_state, [PLATE])
        with cached(candidates), cached(
            _with_sequence_numbers(self._slots(candidates))
        ) as slots:
            sent = slots.dropna(subset="sent").select(
                PLATE, "sent.*", "suppressed_before"
            )
            self.sent.append(sent, batch_id)
            updated_cooldowns = slots.groupBy(PLATE).agg(
                greatest(F.max("sent.arrived_at"), F.max("sent_at")).alias("sent_at"),
                (F.max("seen") - coalesce(F.max("place"), lit(0))).alias("suppressed"),
            )
            self._waits.upsert(updated_cooldowns, batch_id)

    def _slots(self, candidates: DataFrame) -> DataFrame:
        """Aggregate violations to one row per plate and cooldown-length tumbling window.

        At most one violation per window is ``sent``; ``from_pick`` counts it and those after it.
        """
        arrived_at = col("arrived_at")
        slot = window_index("arrived_at", self._wait).alias("slot")
        eligible = candidates.where(
            isnull("sent_at") | (arrived_at >= shift_timestamp("sent_at", self._wait))
        )
        send_times = spaced_instants(eligible, [PLATE], "arrived_at", self._wait)
        send_times = send_times.select(PLATE, slot, arrived_at.alias("pick"))

        joined = lookup_join(
            candidates.select("*", slot), send_times, [PLATE, "slot"], "left"
        )
        send_candidate = when(arrived_at == col("pick"), struct(*STREAM_ORDER, "speed"))
        return joined.groupBy(PLATE, "slot", "sent_at", "suppressed").agg(
            count("*").alias("violations"),
            count_if(arrived_at >= col("pick")).alias("from_pick"),
            F.min(send_candidate).alias("sent"),
        )


def _with_sequence_numbers(slots: DataFrame) -> DataFrame:
    """Number each plate's violations, counting from the last one sent by an earlier batch.

    ``seen`` is the running count at the end of a slot, and ``place`` is the sequence number of its
    sent violation. Violations between consecutive ``place`` values were suppressed.
    """
    window = Window.partitionBy(PLATE).orderBy("slot")
    sent_position = when(isnotnull("sent"), col("seen") - col("from_pick") + 1)
    prev_position = F.max("place").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("seen", col("suppressed") + F.sum("violations").over(window))
        .withColumn("place", sent_position)
        .withColumn(
            "suppressed_before", col("place") - coalesce(prev_position, lit(0)) - 1
        )
    )
