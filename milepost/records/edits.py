"""Registry edit log: ``set`` replaces a plate's drivers with one driver, ``delete`` removes all."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, struct, when

from milepost.operators.joins import lookup_join
from milepost.operators.ranking import first_per_key
from milepost.operators.sequences import BlockedWindow, as_of_join
from milepost.records.registry import (
    filter_by_violation_plates,
    first_drivers,
    with_first_driver,
)
from milepost.schemas import DRIVER_FIELDS, PLATE, REGISTRY_FIELDS

SET, DELETE = "set", "delete"


def filter_valid_edits(edits_df: DataFrame) -> DataFrame:
    """Return the edits with a non-null plate and a supported ``change_kind``."""
    return edits_df.where(col(PLATE).isNotNull() & col("change_kind").isin(SET, DELETE))


def is_upsert() -> Column:
    """Return whether an edit inserts or replaces a plate's driver."""
    return col("change_kind") == SET


def get_latest_edits(edits_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest valid edit per plate, or per plate and ``extra_keys`` if given."""
    newest_first = [desc("changed_at"), desc("change_id")]
    return first_per_key(
        filter_valid_edits(edits_df), [PLATE, *extra_keys], newest_first
    )


def get_deregistered_plates(edits_df: DataFrame) -> DataFrame:
    """Return the plates whose latest edit is a delete."""
    return get_latest_edits(edits_df).where(~is_upsert()).select(PLATE)


def apply_edits(registry_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Merge all edits into the registry. ``change_id`` is the edit that wrote each row, if any."""
    edited_plates_df = filter_valid_edits(edits_df).select(PLATE).distinct()
    unchanged_df = lookup_join(registry_df, edited_plates_df, [PLATE], "left_anti")
    upserts_df = get_latest_edits(edits_df).where(is_upsert())
    merged_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
    return merged_df.select(*REGISTRY_FIELDS, "change_id")


def with_edit_as_of(
    df: DataFrame, edits_df: DataFrame, time_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add ``change_id`` and ``new_driver`` from the plate's latest edit at or before ``time_col``.

    Both are null if there is no such edit, and ``new_driver`` is also null after a ``delete``.
    ``df`` is scanned twice.
    """
    latest_edits_df = get_latest_edits(edits_df, "changed_at").select(
        PLATE,
        col("changed_at").alias(time_col),
        "change_id",
        _new_driver().alias("new_driver"),
    )
    return as_of_join(df, latest_edits_df, [PLATE], time_col, id_cols, balanced=True)


def with_driver_as_of(
    df: DataFrame,
    registry_df: DataFrame,
    edits_df: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Add the plate's driver as of ``time_col``, a ``matched`` flag and the edit's ``change_id``.

    Falls back to the registry's first driver if no edit applies yet or the timestamp is null.
    """
    with_edit_df = with_edit_as_of(
        df, filter_by_violation_plates(edits_df, df), time_col, id_cols
    )
    enriched_df = with_first_driver(
        with_edit_df, filter_by_violation_plates(registry_df, df)
    )
    driver = when(isnotnull("change_id"), col("new_driver")).when(
        col("matched"), struct(*DRIVER_FIELDS)
    )
    driver_cols = {name: driver[name] for name in DRIVER_FIELDS}
    return enriched_df.withColumns({"matched": driver.isNotNull(), **driver_cols}).drop(
        "new_driver"
    )


def build_driver_history(registry_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the driver to alert for each plate.

    Consecutive periods with the same driver are merged, and periods are numbered from 1.
    ``valid_from`` is null if the period predates the log; ``valid_to`` is null if it is current.
    """
    initial_df = first_drivers(registry_df).select(
        PLATE, struct(*DRIVER_FIELDS).alias("driver")
    )
    updates_df = get_latest_edits(edits_df, "changed_at").select(
        PLATE, col("changed_at").alias("valid_from"), _new_driver().alias("driver")
    )
    states_df = updates_df.unionByName(initial_df, allowMissingColumns=True)
    plate_window = BlockedWindow.over_time([PLATE], "valid_from")
    periods_df = plate_window.periods(
        states_df, "driver", "valid_from", "valid_to", "period_no"
    )
    period_no = col("period_no").cast("int")
    return periods_df.select(PLATE, period_no, "valid_from", "valid_to", "driver.*")


def _new_driver() -> Column:
    return when(is_upsert(), struct(*DRIVER_FIELDS))
