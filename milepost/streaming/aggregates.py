"""Streaming aggregations that upsert their changed rows after each micro-batch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    window,
)

from milepost.functions.times import HOUR, micros, micros_between, utc_day, window_start
from milepost.operators.columns import with_column_no_pushdown
from milepost.records.readings import (
    clock_time,
    is_speeding,
    parse_readings,
    filter_with_event_time,
)
from milepost.schemas import PLATE, STREAM_ORDER, VIOLATION_SCHEMA
from milepost.streaming.job import StreamJob

ARRIVAL_TOLERANCE = timedelta(minutes=10)


def is_on_time() -> Column:
    """Check whether a reading arrived within +/- ``ARRIVAL_TOLERANCE`` of its event time."""
    return F.abs(micros_between("clocked_at", "arrived_at")) <= micros(
        ARRIVAL_TOLERANCE
    )


class RunningAggregate(StreamJob):
    """Materializes a streaming aggregation with the given schema and keys into ``table``."""

    output_mode = "update"
    # A no-data micro-batch could only evict state, which the next batch does anyway.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table("table", self.schema, self.keys)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class CityWindows(StreamJob):
    """Aggregates on-time readings into ``table`` by city and hourly event-time window.

    The windows are aggregated in Spark's state store. There is no watermark, so on-time readings
    are counted regardless of shard lag. Readings that are late, early or have no event time go to
    ``strays`` through a separate branch, which rescans the batch but keeps them out of the state.
    """

    output_mode = "update"
    _KEYS = ("window_start", "state", "city")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table(
            "table",
            "window_start TIMESTAMP, state STRING, city STRING, "
            "readings BIGINT, violations BIGINT, max_speed INT",
            self._KEYS,
            day=utc_day("window_start"),
        )
        lineage_schema = "message_id BIGINT, client_id STRING, arrived_at TIMESTAMP"
        self.strays = self._log(
            "strays", f"{lineage_schema}, {VIOLATION_SCHEMA}, reason STRING"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        readings = with_column_no_pushdown(
            parse_readings(stream_df), "clocked_at", clock_time()
        )
        rejection_reason = (
            when(is_on_time(), None)
            .when(isnull("clocked_at"), "untimed")
            .when(col("clocked_at") < col("arrived_at"), "late")
            .otherwise("early")
        )
        classified = readings.withColumn("reason", rejection_reason)
        windows = (
            classified.where(isnull("reason"))
            .withColumn("window_start", window_start("clocked_at", HOUR))
            .groupBy(*self._KEYS)
            .agg(
                count("*").alias("readings"),
                count_if(is_speeding()).alias("violations"),
                F.max("speed").alias("max_speed"),
            )
        )
        return windows.unionByName(
            classified.dropna(subset="reason"), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write sequentially so that a lost state partition is never recomputed by both at once.
        self.table.upsert(batch_df.where(isnull("reason")), batch_id)
        self.strays.append(batch_df.dropna(subset="reason"), batch_id)


class SlidingStateSpeed(RunningAggregate):
    """Mean speed and violation rate per state, over one-hour windows sliding every 15 minutes.

    No watermark is set, so an arbitrarily late reading still updates its four windows. The state
    store grows with the date range (96 small rows per ``state`` per day), not with traffic volume.
    """

    schema = (
        "window_start TIMESTAMP, state STRING, "
        "readings BIGINT, mean_speed DOUBLE, violation_share DOUBLE"
    )
    keys = ("window_start", "state")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_with_event_time(parse_readings(stream_df).dropna(subset="speed"))
            .groupBy(window("clocked_at", "1 hour", "15 minutes"), "state")
            .agg(
                count("*").alias("readings"),
                avg("speed").alias("mean_speed"),
                avg(is_speeding().cast("int")).alias("violation_share"),
            )
            .withColumn("window_start", col("window.start"))
        )


class PlateTotals(RunningAggregate):
    """Running aggregates per plate: counts, maximum speed, and latest location by event time."""

    schema = (
        "licenseplate STRING, readings BIGINT, violations BIGINT, max_speed INT, "
        "last_time TIMESTAMP, last_city STRING, last_state STRING"
    )
    keys = (PLATE,)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        readings = parse_readings(stream_df).dropna(subset=PLATE)
        location_struct = struct(
            "last_time",
            *STREAM_ORDER,
            col("city").alias("last_city"),
            col("state").alias("last_state"),
        )
        return (
            with_column_no_pushdown(readings, "last_time", clock_time())
            .groupBy(PLATE)
            .agg(
                count("*").alias("readings"),
                count_if(is_speeding()).alias("violations"),
                F.max("speed").alias("max_speed"),
                F.max(when(isnotnull("last_time"), location_struct)).alias("last"),
            )
            .select("*", "last.*")
            .drop("last", *STREAM_ORDER)
        )
