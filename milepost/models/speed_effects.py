"""Decompose measured speeds into additive vehicle and device effects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, weekday

from milepost.functions.times import utc_day, utc_hour
from milepost.operators.joins import lookup_join
from milepost.records.readings import SPEED_LIMIT
from milepost.schemas import DEVICE, PLATE
from milepost.scratch import materialize

_SWEEPS_PER_JOB = 2


def estimate_device_offsets(passes: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate each device's speed bias relative to other devices measuring the same vehicles."""
    pair_stats = _aggregate_by_plate_and_device(
        passes.withColumnRenamed("speed", "value")
    )
    device_stats = pair_stats.groupBy(DEVICE).agg(
        F.sum("passes").alias("passes"),
        (F.sum("total") / F.sum("passes")).alias("mean_speed"),
    )
    offsets = _fit_device_effects(pair_stats, sweeps, shrinkage=0)
    return device_stats.join(
        offsets.withColumnRenamed("effect", "speed_offset"), DEVICE
    )


@dataclass(frozen=True)
class SpeedModel:
    """Additive model of speed: a global mean plus hour, vehicle and device effects.

    Effects are shrunk toward zero where there are few passes, and are zero for unseen keys.
    """

    mean: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, passes: DataFrame, sweeps: int = 2, shrinkage: float = 1.0
    ) -> "SpeedModel":
        """Fit the model to ``passes``, which is scanned more than once."""
        mean = passes.agg(coalesce(avg("speed"), lit(SPEED_LIMIT))).first()[0]
        centred = _with_hour(passes).withColumn("value", col("speed") - mean)
        shrunk_mean = (F.sum("value") / (count("*") + shrinkage)).alias("effect")
        hour_effects = materialize(centred.groupBy("hour").agg(shrunk_mean))

        residual = col("value") - col("effect")
        pair_stats = _aggregate_by_plate_and_device(
            lookup_join(centred, hour_effects, ["hour"]).withColumn("value", residual)
        )
        device_effects = _fit_device_effects(pair_stats, sweeps, shrinkage)
        plate_effects = _refit_effects(pair_stats, PLATE, device_effects, shrinkage)
        return cls(
            mean, {"hour": hour_effects, DEVICE: device_effects, PLATE: plate_effects}
        )

    def predict(self, passes: DataFrame) -> DataFrame:
        """Add ``expected_speed`` without using the measured speeds in ``passes``."""
        predictions = _with_hour(passes).withColumn("expected_speed", lit(self.mean))
        adjusted_speed = col("expected_speed") + coalesce("effect", lit(0))
        for key, effect_df in self.effects.items():
            joined = lookup_join(predictions, effect_df, [key], "left")
            predictions = joined.withColumn("expected_speed", adjusted_speed).drop(
                "effect"
            )
        return predictions.drop("hour")


def _with_hour(passes: DataFrame) -> DataFrame:
    """Add an ``hour`` bucket: 0 to 23 on weekdays and 24 to 47 on weekends."""
    is_weekend = weekday(utc_day("clocked_at")) >= 5
    return passes.withColumn(
        "hour", utc_hour("clocked_at") + 24 * is_weekend.cast("int")
    )


def _aggregate_by_plate_and_device(passes: DataFrame) -> DataFrame:
    """Count and sum ``value`` per plate and device: the sufficient statistics for backfitting."""
    grouped = passes.groupBy(PLATE, DEVICE)
    return materialize(
        grouped.agg(count("*").alias("passes"), F.sum("value").alias("total"))
    )


def _fit_device_effects(
    pair_stats: DataFrame, sweeps: int, shrinkage: float
) -> DataFrame:
    """Fit device effects by backfitting from zero; each sweep refits plates, then devices."""
    device_effects = pair_stats.select(DEVICE).distinct().withColumn("effect", lit(0.0))
    for sweep in range(1, sweeps + 1):
        plate_effects = _refit_effects(pair_stats, PLATE, device_effects, shrinkage)
        device_effects = _refit_effects(pair_stats, DEVICE, plate_effects, shrinkage)
        if sweep % _SWEEPS_PER_JOB == 0 or sweep == sweeps:
            device_effects = materialize(device_effects)
    return device_effects


def _refit_effects(
    pair_stats: DataFrame, key: str, other_effects: DataFrame, shrinkage: float
) -> DataFrame:
    """Return the shrunk mean residual per ``key`` after subtracting ``other_effects``."""
    joined = lookup_join(
        pair_stats, other_effects, other_effects.drop("effect").columns
    )
    residual_sum = F.sum(col("total") - col("passes") * col("effect"))
    return joined.groupBy(key).agg(
        (residual_sum / (F.sum("passes") + shrinkage)).alias("effect")
    )
