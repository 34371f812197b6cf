"""Streaming sessionization of each vehicle's passes into trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
)

from milepost.functions.times import shift_timestamp, utc_day, window_index
from milepost.operators.intervals import with_session_start
from milepost.operators.joins import lookup_join
from milepost.records.passes import PASS_KEY, TRIP_GAP, identified
from milepost.records.readings import is_speeding, parse_readings
from milepost.schemas import DEVICE, PLATE
from milepost.scratch import materialize
from milepost.sources.keyed_table import DELETED, KeyedTable
from milepost.streaming.dedup import deduplicate_by_arrival
from milepost.streaming.job import StreamJob

_TRIP_KEY = (PLATE, "trip_start")


class TripTable:
    """Stores each trip in the partition of every day on which a pass could be merged into it.

    A lookup therefore needs only the pass's own day, however long ago the trip started.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "licenseplate STRING, trip_start TIMESTAMP, trip_end TIMESTAMP, passes BIGINT, "
            "violations BIGINT, devices BIGINT, max_speed INT, filed_on DATE"
        )
        keys = [*_TRIP_KEY, "filed_on"]
        self._filed = KeyedTable(spark, path, schema, keys, day=col("filed_on"))

    def read(self) -> DataFrame:
        """Return one row per trip."""
        return (
            self._filed.read()
            .where(col("filed_on") == utc_day("trip_start"))
            .drop("filed_on")
        )

    def near(self, passes: DataFrame, before: int) -> DataFrame:
        """Return the trips the passes could be merged into, as stored prior to commit ``before``."""
        lookup_keys = passes.select(PLATE, utc_day("clocked_at").alias("filed_on"))
        return self._filed.lookup(lookup_keys, before).drop("filed_on").distinct()

    def upsert(self, trips: DataFrame, commit: int) -> None:
        """Write new, updated and ``deleted`` trips."""
        first_day = greatest(
            utc_day(shift_timestamp("trip_start", -TRIP_GAP)), expr("DATE '0001-01-01'")
        )
        last_day = least(
            utc_day(shift_timestamp("trip_end", TRIP_GAP)), expr("DATE '9999-12-31'")
        )
        self._filed.upsert(
            trips.withColumn("filed_on", explode(sequence(first_day, last_day))), commit
        )


class PlateTrips(StreamJob):
    """Sessionizes each plate's passes into ``trips``, splitting on gaps longer than ``TRIP_GAP``.

    An arbitrarily late pass can extend a trip or merge two, which Spark's session windows allow
    only up to a watermark. Each batch is instead merged into the stored trips for its days. Old
    passes are never reread, so even the unbounded trip of an unreadable plate is cheap to extend.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = TripTable(spark, f"{self.folder}/trips")
        self._trip_devices = self._table(
            "trip_devices",
            "licenseplate STRING, trip_start TIMESTAMP, client_id STRING",
            (*_TRIP_KEY, DEVICE),
            day=utc_day("trip_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        passes = deduplicate_by_arrival(
            identified(parse_readings(stream)), PASS_KEY, DEVICE, "speed"
        )
        # Passes in the same tumbling window of length TRIP_GAP always belong to the same trip.
        slot = window_index("clocked_at", TRIP_GAP).alias("slot")
        return passes.select(*PASS_KEY, DEVICE, "speed", slot)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful query's own session disables adaptive execution, and with it skew handling.
        passes = materialize(batch, self.spark)
        segments = materialize(self._parts(passes, batch_id))
        segment_devices = materialize(self._visits(passes, segments, batch_id))

        trip_devices = segment_devices.select(PLATE, "joined", DEVICE).distinct()
        device_counts = trip_devices.groupBy(PLATE, "joined").agg(
            count("*").alias("devices")
        )
        totals = segments.groupBy(PLATE, "joined").agg(
            F.max("trip_end").alias("trip_end"),
            F.sum("passes").alias("passes"),
            F.sum("violations").alias("violations"),
            F.max("max_speed").alias("max_speed"),
        )
        trips = totals.join(device_counts, [PLATE, "joined"])
        self._side_by_side(
            lambda: self.trips.upsert(
                _build_upserts_and_deletes(segments, trips), batch_id
            ),
            lambda: self._trip_devices.upsert(
                _build_upserts_and_deletes(segment_devices, trip_devices), batch_id
            ),
        )

    def _parts(self, passes: DataFrame, batch_id: int) -> DataFrame:
        """Return each affected trip's segments: new passes by slot, and stored trips (null slot).

        ``joined`` is the start time of the merged trip that a segment now belongs to.
        """
        new_segments = passes.groupBy(PLATE, "slot").agg(
            F.min("clocked_at").alias("trip_start"),
            F.max("clocked_at").alias("trip_end"),
            count("*").alias("passes"),
            count_if(is_speeding()).alias("violations"),
            F.max("speed").alias("max_speed"),
        )
        stored = self.trips.near(passes, before=batch_id)
        segments = stored.unionByName(new_segments, allowMissingColumns=True)
        segments = with_session_start(
            segments, [PLATE], "trip_start", "trip_end", TRIP_GAP, "joined"
        )
        new_slot_count = count("slot").over(Window.partitionBy(PLATE, "joined"))
        return segments.withColumn("new_slots", new_slot_count).where(
            col("new_slots") > 0
        )

    def _visits(
        self, passes: DataFrame, segments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the devices in each trip segment."""
        stored_segments = segments.where(isnull("slot")).select(*_TRIP_KEY, "joined")
        stored_devices = self._trip_devices.lookup(
            stored_segments.drop("joined"), before=batch_id
        )
        batch_devices = passes.select(PLATE, "slot", DEVICE).distinct()
        return lookup_join(stored_devices, stored_segments, _TRIP_KEY).unionByName(
            lookup_join(
                batch_devices, segments.select(PLATE, "slot", "joined"), [PLATE, "slot"]
            ),
            allowMissingColumns=True,
        )


def _build_upserts_and_deletes(segments: DataFrame, updates: DataFrame) -> DataFrame:
    """Key updates by their ``joined`` start and add deletes for stored segments whose start changed."""
    superseded = segments.where(isnull("slot") & (col("trip_start") != col("joined")))
    return updates.withColumnRenamed("joined", "trip_start").unionByName(
        superseded.withColumn(DELETED, lit(True)), allowMissingColumns=True
    )
