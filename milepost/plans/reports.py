"""Exact and sketch-based reports on violations, traffic and vehicles."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import movement, offenders, places, racing, sketches
from milepost.operators.bloom import build_bloom_filter
from milepost.operators.sampling import stratified_sample
from milepost.records.archive import parse_archive_records
from milepost.records.changes import get_complete_changes
from milepost.records.passes import find_passes
from milepost.records.readings import is_speeding, parse_readings
from milepost.schemas import PLATE, VIOLATION_KEY
from milepost.scratch import resolve_output_dir
from milepost.sources.tables import read_table
from milepost.sources.versions import publish


def violation_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up stored violations by state, city and day, with subtotals and a grand total."""
    return places.rollup_by_location(_read_stored_violations(spark, sf_dir))


def city_speed_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's exact median, 85th and 95th percentile speeds and violation rate."""
    return places.compute_speed_percentiles(_read_readings(spark, sf_dir))


def speed_limit_what_if(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate each state's violation, vehicle and alert counts under other speed limits."""
    return places.simulate_speed_limits(
        _read_readings(spark, sf_dir), _read_registry(spark, sf_dir)
    )


def violation_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate stored violations per grid cell at three zoom levels."""
    return places.build_heatmap(_read_stored_violations(spark, sf_dir))


def hotspot_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high violation counts into hotspot regions."""
    return places.find_hotspots(_read_stored_violations(spark, sf_dir))


def top_speeders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten fastest vehicles per state and week, with their drivers."""
    return offenders.rank_fastest_plates(
        _read_stored_violations(spark, sf_dir), _read_registry(spark, sf_dir)
    )


def repeat_offenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find vehicles with five or more stored violations in any seven-day window."""
    return offenders.find_frequent_offenders(_read_stored_violations(spark, sf_dir))


def driver_daily_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one daily summary per phone, across all vehicles of a household or fleet."""
    return offenders.build_daily_digest(
        _read_stored_violations(spark, sf_dir), _read_registry(spark, sf_dir)
    )


def plate_violation_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each plate's monthly violations across the archive, table, change feed and stream."""
    archived = parse_archive_records(read_table(spark, sf_dir, "archive_objects"))
    changes = get_complete_changes(read_table(spark, sf_dir, "change_envelopes"))
    return offenders.count_monthly_offences(
        [
            archived,
            _read_stored_violations(spark, sf_dir),
            changes,
            _read_readings(spark, sf_dir),
        ]
    )


def violation_audit_sample(
    spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of stored violations, stratified by state, for manual review."""
    return stratified_sample(
        _read_stored_violations(spark, sf_dir), ["state"], VIOLATION_KEY, fraction, seed
    )


def cloned_plates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find plates seen at locations too far apart for one vehicle to have travelled."""
    return movement.find_suspected_cloned_plates(
        find_passes(_read_readings(spark, sf_dir))
    )


def section_speeding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trip legs between two devices where the average speed exceeded the limit."""
    return movement.find_speeding_sections(find_passes(_read_readings(spark, sf_dir)))


def city_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic volume and travel times between cities."""
    return movement.aggregate_city_flows(find_passes(_read_readings(spark, sf_dir)))


def racing_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of vehicles that sped past three or more devices together."""
    return racing.find_racing_pairs(find_passes(_read_readings(spark, sf_dir)))


def approx_distinct_plates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct vehicles per state and day, with totals, from stored daily sketches."""
    daily_sketches = sketches.build_daily_plate_sketches(_read_readings(spark, sf_dir))
    return sketches.estimate_distinct_plates(
        publish(daily_sketches, resolve_output_dir(spark, "plate-sketches"))
    )


def approx_arrival_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of message arrival lag, per device and overall."""
    return sketches.estimate_arrival_lag(_read_readings(spark, sf_dir))


def approx_frequent_violators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: plates that account for a large share of each device's violations."""
    return sketches.find_frequent_violators(
        _read_readings(spark, sf_dir).where(is_speeding())
    )


def approx_registry_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every observed plate against a stored Bloom filter of the registry."""
    bloom_filter = build_bloom_filter(_read_registry(spark, sf_dir), PLATE)
    stored_filter = publish(bloom_filter, resolve_output_dir(spark, "registry-filter"))
    return sketches.screen_plates(_read_readings(spark, sf_dir), stored_filter)


def _read_stored_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stored_violations")


def _read_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "driver_registry")


def _read_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, sf_dir, "reading_messages"))
