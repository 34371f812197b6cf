"""Driver registry plans: lookups, change merges, history and cleanup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import plates as plate_relations
from milepost.analytics import quality
from milepost.jobs import registry_upkeep
from milepost.records import registry
from milepost.records.readings import find_violations
from milepost.scratch import resolve_output_dir
from milepost.sources.tables import read_registry, read_table

# The most frequent plate, plus two that would break a lookup vulnerable to SQL injection.
EDGE_CASE_PLATES = ("NOPLATE", "ZIP'N", "x' OR '1'='1")


def driver_lookup(
    spark: SparkSession, sf_dir: str, plates: Sequence[str] = EDGE_CASE_PLATES
) -> DataFrame:
    """Return all registry rows for the given plates, which may contain special characters."""
    source_options = {"path": f"{sf_dir}/driver_registry.parquet"}
    registry.register_drivers(read_registry(spark, "parquet", source_options))
    return registry.lookup_drivers(spark, plates)


def registry_first_driver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plate's alert recipient and its number of registered drivers."""
    return registry.get_first_drivers_with_counts(
        read_table(spark, sf_dir, "driver_registry")
    )


def registry_merge_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change log into the registry and return the result."""
    return registry_upkeep.merge_registry(
        read_table(spark, sf_dir, "driver_registry"),
        read_table(spark, sf_dir, "registry_changes"),
        resolve_output_dir(spark, "registry"),
    )


def registry_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the history of each plate's alert recipient as validity intervals."""
    return registry_upkeep.write_history(
        read_table(spark, sf_dir, "driver_registry"),
        read_table(spark, sf_dir, "registry_changes"),
        resolve_output_dir(spark, "history"),
    )


def deregistered_plate_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the stored violations, excluding those of deregistered plates."""
    return registry_upkeep.purge_deregistered(
        read_table(spark, sf_dir, "stored_violations"),
        read_table(spark, sf_dir, "registry_changes"),
        f"{resolve_output_dir(spark, 'purged')}/violations",
    )


def registry_phone_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize registry phone numbers to SMS endpoints and flag those that needed repair."""
    return quality.normalize_phone_numbers(read_table(spark, sf_dir, "driver_registry"))


def linked_plate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find households and fleets: connected components of plates that share phone numbers."""
    return plate_relations.households(read_table(spark, sf_dir, "driver_registry"))


def unmatched_plate_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find registered plates that differ from an unregistered violator by at most one character."""
    return plate_relations.misread_candidates(
        find_violations(read_table(spark, sf_dir, "reading_messages")),
        read_table(spark, sf_dir, "driver_registry"),
    )
