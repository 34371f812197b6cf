"""Approximate analytics using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from milepost.functions.rollups import rollup_level
from milepost.functions.times import SECOND, micros, micros_between, utc_day
from milepost.operators.bloom import probe_bloom_filter
from milepost.records.passes import identified
from milepost.records.readings import filter_with_event_time
from milepost.schemas import DEVICE, PLATE

# 2**14 registers take at most 16 kB and have a standard error of 0.8%.
_HLL_BITS = 14
# Quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Tracking this many plates bounds each count's error to 0.4% of its device's total.
_MAX_TRACKED_PLATES = 1000


def build_daily_plate_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of plates per state and day, to be stored and merged later."""
    by_state_day = identified(readings).groupBy(
        "state", utc_day("clocked_at").alias("day")
    )
    # Hash the plates first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(PLATE), _HLL_BITS)
    return by_state_day.agg(count("*").alias("readings"), sketch.alias("sketch"))


def estimate_distinct_plates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct plates per state and day, per state and overall."""
    totals = sketches.rollup("state", "day").agg(
        rollup_level("day", "state", "all"),
        F.sum("readings").alias("readings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("plates"),
    )
    return totals.select("level", "state", "day", "readings", "plates")


def estimate_arrival_lag(readings: DataFrame) -> DataFrame:
    """Estimate per-device quantiles of the lag from event time to arrival, in seconds.

    The rollup row for all devices has a null device.
    """
    percents = (50, 95, 99)
    lag = micros_between("clocked_at", "arrived_at") / micros(SECOND)
    quantiles = percentile_approx(
        "lag", [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    by_device = (
        filter_with_event_time(readings).select(DEVICE, lag.alias("lag")).rollup(DEVICE)
    )
    return by_device.agg(
        count("*").alias("readings"),
        *[
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ],
        F.max("lag").alias("max_lag"),
    )


def find_frequent_violators(
    violations: DataFrame, min_share: float = 0.045
) -> DataFrame:
    """Return plates estimated to account for at least ``min_share`` of a device's violations.

    With the default, every plate with at least 5% is reported and none with under 4%.
    """
    top_k = call_function(
        "approx_top_k", PLATE, lit(int(1 / min_share) + 5), lit(_MAX_TRACKED_PLATES)
    )
    devices = violations.dropna(subset=PLATE).groupBy(DEVICE)
    devices = devices.agg(top_k.alias("top"), count("*").alias("device_violations"))
    plates = devices.select(
        DEVICE, inline("top").alias(PLATE, "violations"), "device_violations"
    )
    return plates.where(col("violations") >= min_share * col("device_violations"))


def screen_plates(readings: DataFrame, registry_filter: DataFrame) -> DataFrame:
    """Count readings per plate and flag possible matches in the registry's Bloom filter."""
    plates = (
        readings.dropna(subset=PLATE).groupBy(PLATE).agg(count("*").alias("readings"))
    )
    return probe_bloom_filter(plates, PLATE, registry_filter, "maybe_registered")
