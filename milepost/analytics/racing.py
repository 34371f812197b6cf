"""Detection of vehicle pairs that speed past multiple devices together."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    sequence,
    struct,
)

from milepost.functions.times import micros, micros_between, window_index
from milepost.operators.joins import lookup_join
from milepost.operators.ranking import top_per_key
from milepost.records.readings import is_speeding
from milepost.schemas import DEVICE, PLATE
from milepost.scratch import materialize


def find_racing_pairs(
    passes: DataFrame, max_gap: timedelta = timedelta(seconds=5), min_devices: int = 3
) -> DataFrame:
    """Return plate pairs whose violations co-occur at ``min_devices`` or more devices.

    A co-occurrence is two violations at one device at most ``max_gap`` apart. Busy devices produce
    too many to enumerate, nearly all coincidental. Candidate pairs are therefore generated from
    each plate's lower-traffic devices, with no false negatives, and only those pairs are counted.
    """
    time_slot = window_index("clocked_at", max_gap).alias("slot")
    violations = materialize(
        passes.where(is_speeding()).select(
            PLATE, DEVICE, time_slot, "clocked_at", "speed"
        )
    )
    candidates = _find_candidate_pairs(violations, min_devices)

    right = violations.withColumnsRenamed(
        {PLATE: "other", "clocked_at": "other_at", "speed": "other_speed"}
    )
    left = _with_adjacent_slots(lookup_join(violations, candidates, [PLATE]))
    cooccurrences = lookup_join(left, right, ["other", DEVICE, "slot"]).where(
        F.abs(micros_between("clocked_at", "other_at")) <= micros(max_gap)
    )
    by_pair = cooccurrences.groupBy(
        least(PLATE, "other").alias("plate_a"),
        greatest(PLATE, "other").alias("plate_b"),
    )
    return by_pair.agg(
        count_distinct(DEVICE).alias("devices"),
        count("*").alias("meetings"),
        F.max(greatest("speed", "other_speed")).alias("max_speed"),
    ).where(col("devices") >= min_devices)


def _find_candidate_pairs(violations: DataFrame, min_devices: int) -> DataFrame:
    """Return candidate pairs, with the plate that has fewer violations first and ``other`` second.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If two plates co-occur at three
    devices, the one with the least traffic is not among the two busiest devices of either plate.
    Each plate's ``min_devices - 1`` busiest devices can therefore be pruned from the search.
    """
    counts = materialize(violations.groupBy(PLATE, DEVICE).count())
    device_totals = counts.groupBy(DEVICE).agg(F.sum("count").alias("traffic"))
    plate_totals = counts.groupBy(PLATE).agg(F.sum("count").alias("activity"))
    order_by = [desc("traffic"), DEVICE]
    busiest = top_per_key(
        lookup_join(counts, device_totals, [DEVICE]),
        [PLATE],
        order_by,
        min_devices - 1,
        "rank",
    )

    occurrences = violations.select(PLATE, DEVICE, "slot").distinct()
    prefix = lookup_join(
        occurrences, busiest.select(PLATE, DEVICE), [PLATE, DEVICE], "left_anti"
    )
    prefix = materialize(lookup_join(prefix, plate_totals, [PLATE]))
    other_prefix = prefix.withColumnsRenamed(
        {PLATE: "other", "activity": "other_activity"}
    )
    pairs = lookup_join(_with_adjacent_slots(prefix), other_prefix, [DEVICE, "slot"])
    is_canonical_order = struct("activity", PLATE) < struct("other_activity", "other")
    return pairs.where(is_canonical_order).select(PLATE, "other").distinct()


def _with_adjacent_slots(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))
