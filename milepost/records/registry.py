"""Driver registry lookups: match plates to their owners and select the driver to alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from milepost.operators.joins import lookup_join
from milepost.operators.ranking import first_per_key
from milepost.records.readings import select_violation_plates
from milepost.schemas import DRIVER_FIELDS, PLATE, REGISTRY_FIELDS

REGISTRY_VIEW = "driver_data"

# Sort order (ascending, nulls last) that picks the first driver when a plate has several owners.
_DRIVER_ORDER = ("last_name", "first_name", "myphone")


def register_drivers(registry_df: DataFrame) -> None:
    """Expose the registry to SQL as the ``driver_data`` temporary view."""
    registry_df.createOrReplaceTempView(REGISTRY_VIEW)


def lookup_drivers(spark: SparkSession, plates: Sequence[str]) -> DataFrame:
    """Return all ``driver_data`` rows for the given plates.

    Plates are passed as literals, never interpolated into SQL, and the filter is pushed down to
    the source.
    """
    return (
        spark.table(REGISTRY_VIEW)
        .where(col(PLATE).isin(*plates))
        .select(*REGISTRY_FIELDS)
    )


def get_registered_plates(registry_df: DataFrame) -> DataFrame:
    """Return the distinct non-null plates in the registry."""
    return registry_df.select(PLATE).dropna().distinct()


def filter_by_violation_plates(df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Filter registry rows or edits to a batch's plates to avoid shuffling unrelated rows."""
    return lookup_join(
        df, select_violation_plates(violations_df).distinct(), [PLATE], "left_semi"
    )


def first_drivers(registry_df: DataFrame) -> DataFrame:
    """Deduplicate the registry to one row per plate, keeping the driver who receives alerts."""
    owners_df = registry_df.select(PLATE, *DRIVER_FIELDS).dropna(subset=PLATE)
    return first_per_key(
        owners_df, [PLATE], [asc_nulls_last(name) for name in _DRIVER_ORDER]
    )


def get_first_drivers_with_counts(registry_df: DataFrame) -> DataFrame:
    """Return each plate's first driver, registry row count and distinct driver count."""
    driver_counts_df = (
        registry_df.dropna(subset=PLATE).groupBy(PLATE, *DRIVER_FIELDS).count()
    )
    nulls_last_keys = [struct(isnull(name), name) for name in _DRIVER_ORDER]
    plate_summary_df = driver_counts_df.groupBy(PLATE).agg(
        min_by(struct(*DRIVER_FIELDS), struct(*nulls_last_keys)).alias("chosen"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_drivers"),
    )
    return plate_summary_df.select(PLATE, "chosen.*", "n_rows", "n_drivers")


def with_first_driver(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Left join each plate's first driver and add a ``matched`` flag."""
    drivers_df = first_drivers(registry_df).select(
        PLATE, lit(True).alias("matched"), *DRIVER_FIELDS
    )
    return lookup_join(df, drivers_df, [PLATE], "left").fillna({"matched": False})


def match_first_driver(violations_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Join each violation to its plate's first driver, dropping unmatched violations."""
    return lookup_join(violations_df, first_drivers(registry_df), [PLATE])


def match_all_drivers(violations_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Join each violation to every registry row with an exact plate match."""
    return lookup_join(
        violations_df, registry_df.select(PLATE, *DRIVER_FIELDS), [PLATE]
    )


def find_unmatched_violations(
    violations_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Return violations with no registry match; ``reason`` is ``no_plate`` or ``unknown_plate``."""
    reason = when(isnull(PLATE), "no_plate").otherwise("unknown_plate")
    unmatched_df = lookup_join(
        violations_df, get_registered_plates(registry_df), [PLATE], "left_anti"
    )
    return unmatched_df.withColumn("reason", reason)
