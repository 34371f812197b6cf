"""Forecast next week's violations per state and hour."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_date,
)

from milepost.functions.times import HOUR, micros, window_index
from milepost.operators.joins import lookup_join
from milepost.records.readings import filter_with_event_time
from milepost.scratch import materialize

_HOURS_PER_WEEK = 168
# Prior strength: above this expected count, a state's own hourly count outweighs the seasonality.
_PRIOR_VIOLATIONS = 200.0


def forecast_hourly_violations(
    violations_df: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Train on ``weeks`` weeks from ``start`` and forecast the following 168 hours.

    A state's weekly total is distributed by a seasonal profile shared by all states: each day's
    share of the week, times each hour's share of a weekday or weekend day. Where a state has many
    violations, its own counts for that hour dominate. ``actual`` is the observed holdout count.
    """
    first_hour = unix_date(lit(start)).cast("bigint") * 24
    elapsed = window_index("clocked_at", HOUR) - first_hour
    df = filter_with_event_time(violations_df.dropna(subset="state")).withColumn(
        "elapsed", elapsed
    )
    df = df.where(col("elapsed").between(0, (weeks + 1) * _HOURS_PER_WEEK - 1))
    is_history = col("elapsed") < weeks * _HOURS_PER_WEEK
    by_state_hour = df.groupBy(
        "state", (col("elapsed") % _HOURS_PER_WEEK).alias("hour")
    )
    counts = materialize(
        by_state_hour.agg(
            count_if(is_history).alias("seen"), count_if(~is_history).alias("actual")
        )
    )

    totals = (
        counts.groupBy("state")
        .agg(F.sum("seen").alias("total"))
        .where(col("total") > 0)
    )
    all_hours = explode(sequence(lit(0).cast("bigint"), lit(_HOURS_PER_WEEK - 1)))
    grid = (
        totals.withColumn("hour", all_hours)
        .join(counts, ["state", "hour"], "left")
        .fillna(0)
    )
    grid = lookup_join(grid, _estimate_weekly_seasonality(grid, start), ["hour"])

    share = col("pattern") / F.sum("pattern").over(Window.partitionBy("state"))
    grid = grid.withColumn("expected", col("total") * share)
    state_factor = (col("seen") + _PRIOR_VIOLATIONS) / (
        col("expected") + _PRIOR_VIOLATIONS
    )
    forecast_hour = first_hour + weeks * _HOURS_PER_WEEK + col("hour")
    return grid.select(
        "state",
        timestamp_micros(forecast_hour * micros(HOUR)).alias("hour_start"),
        "actual",
        (col("expected") * state_factor / weeks).alias("forecast"),
    )


def _estimate_weekly_seasonality(grid: DataFrame, start: date) -> DataFrame:
    """Sum violations across states per hour of week, smoothing weekdays and weekends separately."""
    day = floor(col("hour") / 24)
    is_weekend = (day + start.weekday()) % 7 >= 5
    day_total = F.sum("seen").over(Window.partitionBy(is_weekend, day))
    hour_total = F.sum("seen").over(Window.partitionBy(is_weekend, col("hour") % 24))
    day_type_total = F.sum("seen").over(Window.partitionBy(is_weekend))
    seasonality = coalesce(day_total * try_divide(hour_total, day_type_total), lit(0))
    hourly_counts = grid.groupBy("hour").agg(F.sum("seen").alias("seen"))
    return hourly_counts.select("hour", seasonality.alias("pattern"))
