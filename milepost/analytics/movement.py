"""Analysis of vehicle movement between devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from milepost.functions.times import SECOND, micros
from milepost.operators.quantiles import exact_median
from milepost.records.passes import find_legs, is_drivable, is_impossible
from milepost.records.readings import SPEED_LIMIT, is_speeding
from milepost.schemas import PLATE
from milepost.scratch import materialize


def find_suspected_cloned_plates(passes: DataFrame) -> DataFrame:
    """Return plates with legs that are physically impossible for a single vehicle."""
    impossible = is_impossible()
    by_plate = find_legs(passes).groupBy(PLATE)
    return by_plate.agg(
        count("*").alias("legs"),
        count_if(impossible).alias("impossible_legs"),
        F.max(when(impossible, col("miles"))).alias("max_miles"),
        F.min(when(impossible, col("end.clocked_at"))).alias("first_seen"),
    ).where(col("impossible_legs") > 0)


def find_speeding_sections(
    passes: DataFrame, limit: int = SPEED_LIMIT, min_miles: float = 1
) -> DataFrame:
    """Return legs whose average speed exceeds the limit.

    ``undetected`` is true if neither device recorded a violation.
    """
    legs = find_legs(passes, "message_id", "speed")
    speeding = legs.where(
        is_drivable() & (col("miles") >= min_miles) & is_speeding(limit, "mph")
    )
    is_detected = is_speeding(limit, "start.speed") | is_speeding(limit, "end.speed")
    return speeding.select(
        col("start.message_id").alias("from_message"),
        col("end.message_id").alias("to_message"),
        PLATE,
        "miles",
        "mph",
        (~is_detected.eqNullSafe(True)).alias("undetected"),
    )


def aggregate_city_flows(passes: DataFrame) -> DataFrame:
    """Compute leg count, distinct plates and median duration per origin-destination city pair."""
    route_keys = ["from_state", "from_city", "to_state", "to_city"]
    legs = find_legs(passes, "state", "city").where(is_drivable())
    legs = legs.select(
        "start.state", "start.city", "end.state", "end.city", PLATE, "micros"
    )
    is_intercity = struct("from_state", "from_city") != struct("to_state", "to_city")
    journeys = materialize(
        legs.toDF(*route_keys, PLATE, "micros").dropna().where(is_intercity)
    )

    totals = journeys.groupBy(*route_keys).agg(
        count("*").alias("legs"), count_distinct(PLATE).alias("plates")
    )
    medians = exact_median(journeys, route_keys, "micros", bin_width=micros(SECOND))
    median_seconds = (col("median") / micros(SECOND)).alias("median_seconds")
    return totals.join(medians.select(*route_keys, median_seconds), route_keys)
