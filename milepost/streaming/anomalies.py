"""Hourly anomaly scoring of each device's traffic against its recent history.

Messages are aggregated per device and hour, so high-volume devices do not cause skew. An hour's
baseline depends only on earlier totals. A late message of any age therefore updates its own hour
and later ones, and the result does not depend on batch boundaries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    log,
    pmod,
    sequence,
    signum,
    sqrt,
    timestamp_micros,
    try_divide,
    when,
)

from milepost.functions.times import HOUR, micros, utc_day, window_index
from milepost.records.passes import has_plausible_speed
from milepost.records.readings import parse_readings
from milepost.schemas import DEVICE
from milepost.streaming.job import StreamJob

ANOMALY_THRESHOLD = 4.5
MIN_STUCK_READINGS = 8
RETIRED = "retired"

# Weight of the prior estimate of hourly volume, as a pseudo-count of messages.
_PRIOR_MESSAGES = 3.0
# Hour-to-hour variation in mean speed under normal traffic.
_SPEED_DRIFT = 2.5
_MIN_SPEED_SAMPLES = 10
# Squared errors are summed as a quotient and remainder of this unit, so neither sum overflows.
_ERROR_UNIT = 2.0**26
_SUM_COLUMNS = ("messages", "speeds", "speed_sum", "speed_squares")
_DETAIL_COLUMNS = ("slowest", "fastest", "expected_messages")
_SCORE_COLUMNS = (
    "expected_messages",
    "mean_speed",
    "expected_speed",
    "volume_score",
    "speed_score",
)
_SCHEMA = (
    f"client_id STRING, hour BIGINT, {' BIGINT, '.join(_SUM_COLUMNS)} BIGINT, slowest INT, fastest INT, "
    f"{' DOUBLE, '.join(_SCORE_COLUMNS)} DOUBLE, warming_up BOOLEAN, finding STRING, latest_hour BIGINT"
)


class AnomalyScores(StreamJob):
    """Maintains anomaly scores per device and arrival hour; see ``scores``.

    ``memory`` is the lookback window for a device's baseline. A device inactive for that long has
    no baseline left: its last row is marked ``retired``, and it is treated as new if it resumes.
    During the ``warm_up`` period a device is scored, but its scores produce no finding.

    Hourly totals are aggregated in Spark's state store. To score them, each batch reads the
    lookback history of its own devices, or of all devices when a new hour has started.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        memory: timedelta = timedelta(weeks=4),
        warm_up: timedelta = timedelta(days=3),
    ):
        super().__init__(spark, folder)
        self._hours = self._table(
            "hours", _SCHEMA, [DEVICE, "hour"], day=utc_day(_hour_start())
        )
        self._memory = memory // HOUR
        self._warm_up = warm_up // HOUR

    def scores(self) -> DataFrame:
        """Return the hourly scores, with each message counted in exactly one row.

        Rows for the stream's latest hour are ``provisional``. Scores are in standard deviations,
        and are negative when volume or speed is lower than expected. ``finding`` is the anomaly
        type: ``stuck`` or ``reads_high`` (a faulty or tampered sensor), ``slowdown`` (a crash or
        jam), ``surge``, or, once the hour is complete, ``closure``.
        """
        provisional = col("hour") == lit(self._latest_hour())
        is_provisional_closure = provisional & (col("finding") == "closure")
        return self._hours.read().select(
            DEVICE,
            _hour_start().alias("hour_start"),
            "messages",
            *_SCORE_COLUMNS,
            greatest(F.abs("volume_score"), F.abs("speed_score")).alias("score"),
            when(~is_provisional_closure, col("finding")).alias("finding"),
            "warming_up",
            provisional.alias("provisional"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        speed = when(has_plausible_speed(), col("speed"))
        hour = window_index("arrived_at", HOUR).alias("hour")
        metrics = (lit(1), speed.isNotNull().cast("int"), speed, speed * speed)
        sums = [
            F.sum(metric).alias(name) for name, metric in zip(_SUM_COLUMNS, metrics)
        ]
        grouped = parse_readings(stream).groupBy(DEVICE, hour)
        return grouped.agg(
            *sums, F.min(speed).alias("slowest"), F.max(speed).alias("fastest")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        min_hour, max_hour = batch.agg(F.min("hour"), F.max("hour")).first()
        prev_latest_hour = self._latest_hour(batch_id)
        prev_latest_hour = max_hour if prev_latest_hour is None else prev_latest_hour
        latest_hour = max(max_hour, prev_latest_hour)
        epoch_days = range(
            (min(min_hour, prev_latest_hour) - self._memory) // 24,
            latest_hour // 24 + 1,
        )
        days = {date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in epoch_days}
        if latest_hour > prev_latest_hour:
            stored = self._hours.read(batch_id, days)
        else:
            stored = self._hours.lookup(batch.select(DEVICE), batch_id, days)
        hourly = self._with_silent_hours(
            _merge_hourly_totals(batch, stored), latest_hour
        )
        scored = self._judged(self._expecting(hourly))
        self._hours.upsert(scored.withColumn("latest_hour", lit(latest_hour)), batch_id)

    def _latest_hour(self, before: float = float("inf")) -> int | None:
        commits = [
            commit for commit in self._hours.changes.commits() if commit < before
        ]
        row = (
            self._hours.changes.read_commits(commits[-1:]).select("latest_hour").first()
        )
        return row.latest_hour if row else None

    def _with_silent_hours(self, totals: DataFrame, latest_hour: int) -> DataFrame:
        """Fill in missing hours and mark rows ``stale`` from each device's first change onward.

        ``life`` is a lifecycle index that increments after each retirement. Each row is exploded
        into the missing hours up to the next row, which avoids a join.
        """
        hour = col("hour")
        window = Window.partitionBy(DEVICE).orderBy("hour")
        retirement_hour = col("last_heard") + self._memory
        fill_limit = when(hour <= retirement_hour, retirement_hour)
        fill_end = least(
            col("next_hour") - 1, coalesce(fill_limit, hour), lit(latest_hour)
        )

        def is_retirement_hour(hour_col: Column) -> Column:
            return coalesce(hour_col == fill_limit, col("finding") == RETIRED)

        after_change = (
            count_if(col("changed") | (fill_end > hour)).over(_earlier(window)) > 0
        )
        lifecycle_index = count_if(is_retirement_hour(fill_end)).over(_earlier(window))
        marked = totals.withColumns(
            {"stale": col("changed") | after_change, "life": lifecycle_index}
        )
        filled = marked.withColumn("filled", explode(sequence(hour, fill_end)))
        is_original = col("filled") == hour
        return filled.select(
            DEVICE,
            "life",
            col("filled").alias("hour"),
            *[
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in _SUM_COLUMNS
            ],
            *[when(is_original, col(name)).alias(name) for name in _DETAIL_COLUMNS],
            (col("stale") | ~is_original).alias("stale"),
            is_retirement_hour(col("filled")).alias("retires"),
        )

    def _recent(self, int_col: Column, partition_col: str = "life") -> Column:
        """Sum over the lookback window before the current hour, as a difference of running sums."""
        expired_window = _series_window(partition_col).rangeBetween(
            Window.unboundedPreceding, -self._memory - 1
        )
        expired_sum = coalesce(F.sum(int_col).over(expired_window), lit(0))
        return _sum_preceding(int_col, partition_col) - expired_sum

    def _expecting(self, hourly: DataFrame) -> DataFrame:
        """Add the expected volume and speed for each hour.

        Expected volume starts from the hourly mean. It is updated with the same hour of day on the
        opposite day type (weekday or weekend), then on the matching day type.
        """
        is_weekend = pmod(floor(col("hour") / 24) + 3, lit(7)) >= 5
        seasonal_columns = {}
        for name, value in {"hours": lit(1), "messages": col("messages")}.items():
            all_days_sum = self._recent(value, "time_of_day")
            weekend_sum = self._recent(when(is_weekend, value), "time_of_day")
            day_type_sum = when(is_weekend, weekend_sum).otherwise(
                all_days_sum - weekend_sum
            )
            seasonal_columns |= {
                f"daily_{name}": all_days_sum,
                f"slot_{name}": day_type_sum,
            }
        # Combine with life into one key; otherwise Spark reorders the windows and adds a sort.
        hourly = hourly.withColumn(
            "time_of_day", col("life") * 24 + pmod("hour", lit(24))
        )
        min_changed, max_changed = (
            last(name, ignorenulls=True).over(_earlier(_series_window("life")))
            != col(name)
            for name in ("slowest", "fastest")
        )
        with_history = hourly.withColumns(seasonal_columns).withColumns(
            {
                "past_hours": self._recent(lit(1)),
                **{f"past_{name}": self._recent(col(name)) for name in _SUM_COLUMNS},
                "speeds_so_far": _sum_preceding(col("speeds")),
                "new_spread": min_changed | max_changed,
            }
        )

        def update_rate(
            prior_rate: Column, observed: Column, num_hours: Column
        ) -> Column:
            return (
                prior_rate
                * (observed + _PRIOR_MESSAGES)
                / (prior_rate * num_hours + _PRIOR_MESSAGES)
            )

        slot_messages = col("slot_messages")
        slot_hours = col("slot_hours")
        rate = try_divide("past_messages", "past_hours")
        rate = update_rate(
            rate, col("daily_messages") - slot_messages, col("daily_hours") - slot_hours
        )
        expected = when(col("stale"), update_rate(rate, slot_messages, slot_hours))
        return with_history.withColumns(
            {
                "expected_messages": expected.otherwise(col("expected_messages")),
                "mean_speed": try_divide("speed_sum", "speeds"),
                "expected_speed": try_divide("past_speed_sum", "past_speeds"),
                "warming_up": col("past_hours") < self._warm_up,
            }
        )

    def _judged(self, hourly: DataFrame) -> DataFrame:
        """Score the stale hours and classify their anomalies.

        A sum over an inactive period, or over a run with the same min and max speed, is the running
        sum minus its value at the start of that run. This lets all the windows share one sort.
        """
        count = col("messages")
        expected = col("expected_messages")
        # Use integer thousandths so rounding does not depend on where the running sums start.
        squared_error = (count - expected) ** 2 * 1000
        quotient = floor(squared_error / _ERROR_UNIT)
        remainder = floor(squared_error - quotient * _ERROR_UNIT + 0.5)
        summed = hourly.withColumns(
            {
                "errors": (
                    self._recent(quotient) * _ERROR_UNIT + self._recent(remainder)
                )
                / 1e3,
                "missed_so_far": _sum_preceding(
                    when(count == 0, floor(expected * 1000 + 0.5))
                ),
                "run_speeds": _sum_since_mark(col("new_spread"), col("speeds_so_far")),
            }
        )
        summed = summed.withColumn(
            "missed", _sum_since_mark(count > 0, col("missed_so_far")) / 1e3
        )
        is_constant_speed = col("slowest") == col("fastest")
        repeat_count = col("speeds") + least("run_speeds", "past_speeds")
        volume_score = col("volume_score")
        speed_score = col("speed_score")
        finding = (
            when(col("retires"), RETIRED)
            .when(is_constant_speed & (repeat_count >= MIN_STUCK_READINGS), "stuck")
            .when(col("warming_up"), None)
            .when(speed_score <= -ANOMALY_THRESHOLD, "slowdown")
            .when(speed_score >= ANOMALY_THRESHOLD, "reads_high")
            .when(volume_score <= -ANOMALY_THRESHOLD, "closure")
            .when(volume_score >= ANOMALY_THRESHOLD, "surge")
        )
        scores = {"volume_score": _volume_score(), "speed_score": _speed_score()}
        return summed.where("stale").withColumns(scores).withColumn("finding", finding)


def _merge_hourly_totals(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge stored and batch totals, preferring the batch's rows and flagging them as ``changed``.

    Each row gets its device's ``next_hour`` and most recent active hour (``last_heard``).
    The result is partitioned by device, so scoring needs no further shuffle.
    """
    existing = stored.select(DEVICE, "hour", *_SUM_COLUMNS, *_DETAIL_COLUMNS, "finding")
    combined = batch.withColumn("changed", lit(True)).unionByName(
        existing.withColumn("changed", lit(False)), allowMissingColumns=True
    )
    hour = col("hour")
    window = Window.partitionBy(DEVICE).orderBy("hour", "changed")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_active = F.max(when(col("messages") > 0, hour)).over(running_window)
    annotated = combined.withColumns(
        {"next_hour": lead(hour).over(window), "last_heard": last_active}
    )
    return annotated.where(~hour.eqNullSafe(col("next_hour")))


def _series_window(partition_col: str) -> WindowSpec:
    return Window.partitionBy(DEVICE, partition_col).orderBy("hour")


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(int_col: Column, partition_col: str = "life") -> Column:
    """Return the running sum over all hours before the current one."""
    return coalesce(
        F.sum(int_col).over(_earlier(_series_window(partition_col))), lit(0)
    )


def _sum_since_mark(is_reset: Column, running_sum: Column) -> Column:
    """Return the increase in a non-decreasing sum since the last reset at or before this hour."""
    running_window = _series_window("life").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return running_sum - coalesce(
        F.max(when(is_reset, running_sum)).over(running_window), lit(0)
    )


def _volume_score() -> Column:
    """Return the Poisson deviance residual, adjusted for the device's overdispersion.

    Consecutive empty hours are scored cumulatively, so a sustained closure is detected even on a
    low-traffic road.
    """
    count = col("messages")
    expected = col("expected_messages")
    clamped_expected = greatest(expected, lit(0.1))
    half_deviance = count * log(count / clamped_expected) - count + clamped_expected
    deviance = 2 * when(count > 0, F.abs(half_deviance)).otherwise(
        expected + col("missed")
    )
    dispersion = greatest(lit(1.0), try_divide("errors", "past_messages"))
    return signum(count - expected) * sqrt(deviance / dispersion)


def _speed_score() -> Column:
    expected = col("expected_speed")
    variance = F.abs(try_divide("past_speed_squares", "past_speeds") - expected**2)
    std_error = sqrt(try_divide(variance, "speeds") + _SPEED_DRIFT**2)
    return when(
        col("past_speeds") >= _MIN_SPEED_SAMPLES,
        (col("mean_speed") - expected) / std_error,
    )


def _hour_start() -> Column:
    return timestamp_micros(col("hour") * micros(HOUR))
