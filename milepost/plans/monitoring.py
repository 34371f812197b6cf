"""Monitoring plans: streaming aggregates and stream health reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import quality
from milepost.records.readings import parse_readings
from milepost.scratch import resolve_output_dir
from milepost.sources.tables import read_table, replay_table
from milepost.streaming.aggregates import CityWindows, PlateTotals, SlidingStateSpeed
from milepost.streaming.alert_match import AlertStoreMatch, union_inserts_and_alerts
from milepost.streaming.anomalies import AnomalyScores
from milepost.streaming.dedup import DistinctViolations
from milepost.streaming.devices import DeviceSilences, ReceivedCounts
from milepost.streaming.trips import PlateTrips


def received_count_stream(
    spark: SparkSession, sf_dir: str, expected_count: int = 10
) -> DataFrame:
    """Return each device's running message count and when it reached ``expected_count``."""
    job = ReceivedCounts(spark, resolve_output_dir(spark, "received"), expected_count)
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.counts.read()


def stream_device_silence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect gaps of more than six hours in which a device sent no messages."""
    job = DeviceSilences(spark, resolve_output_dir(spark, "silences"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.silences.read()


def stream_dedup_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stream's violations by dropping redeliveries."""
    job = DistinctViolations(spark, resolve_output_dir(spark, "distinct"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.violations.read()


def stream_city_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic per city in hourly event-time windows, using only on-time readings."""
    job = CityWindows(spark, resolve_output_dir(spark, "city-windows"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.table.read()


def stream_sliding_state_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean speed per state over sliding one-hour windows, updated by late readings."""
    job = SlidingStateSpeed(spark, resolve_output_dir(spark, "state-speed"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.table.read()


def stream_plate_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plate's running totals, maximum speed and last known location."""
    job = PlateTotals(spark, resolve_output_dir(spark, "plate-totals"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.table.read()


def stream_plate_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each vehicle's stream of passes into trips."""
    job = PlateTrips(spark, resolve_output_dir(spark, "trips"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.trips.read()


def stream_alert_store_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each violation inserted into the table to the alerts received within 15 minutes."""
    job = AlertStoreMatch(spark, resolve_output_dir(spark, "alert-match"))
    changes = replay_table(spark, sf_dir, "change_envelopes")
    alerts = changes.alongside(
        read_table(spark, sf_dir, "alert_envelopes"), "received_at"
    )
    job.replay(changes, union_inserts_and_alerts(changes.stream, alerts.stream))
    return job.matches.read()


def stream_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each device's hourly volume and speeds against its historical baseline."""
    job = AnomalyScores(spark, resolve_output_dir(spark, "anomalies"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.scores()


def device_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize, per device, the messages that the main job drops or cannot fully use."""
    return quality.summarize_device_quality(
        read_table(spark, sf_dir, "reading_messages")
    )


def payload_key_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the keys and types observed in device payloads."""
    return quality.profile_payload_keys(read_table(spark, sf_dir, "reading_messages"))


def shard_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each shard's daily volume and peak five-second batch."""
    return quality.summarize_shard_load(read_table(spark, sf_dir, "reading_messages"))


def stuck_sensor_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a device reported the same speed."""
    return quality.find_stuck_sensor_runs(
        parse_readings(read_table(spark, sf_dir, "reading_messages"))
    )
