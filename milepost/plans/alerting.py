"""Alerting plans: detect violations, join them to drivers and send SMS notifications."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, json_tuple, lit

from milepost.analytics import audits, offenders
from milepost.functions.payloads import payload_text
from milepost.jobs import recovery
from milepost.operators.joins import union_all
from milepost.records import alerts, envelopes, registry
from milepost.records.readings import find_violations, parse_readings
from milepost.schemas import ALERT_FIELDS, DRIVER_FIELDS, PLATE, READING_FIELDS
from milepost.scratch import resolve_output_dir
from milepost.sources.commit_log import COMMIT, CommitLog
from milepost.sources.replay import Replay
from milepost.sources.tables import read_table, replay_table
from milepost.streaming.alerting import (
    LiveRegistryAlerts,
    SpeedingAlerts,
    ViolationRecorder,
)
from milepost.streaming.cooldown import AlertCooldown
from milepost.streaming.notifier import Notifier, SubscriptionTable

# Arrival times at which the restart simulations interrupt the replayed stream.
FIRST_CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)
SECOND_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def speeding_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the notifications for speeding drivers in one batch query, without sending them."""
    matched = registry.match_first_driver(
        _read_violations(spark, sf_dir), _read_registry(spark, sf_dir)
    )
    notifications = alerts.build_notifications(matched.dropna(subset=ALERT_FIELDS))
    return notifications.select("message_id", PLATE, "speed", "endpoint", "message")


def speeding_alert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main streaming job, which also stores every violation, and return its alerts."""
    job = _build_alerts_job(spark, sf_dir, resolve_output_dir(spark, "speeding-alerts"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.alerts.read().select(
        col("key").alias("partition_key"), payload_text(col("value")).alias("alert")
    )


def sms_notifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the notifier's outbox after a dry run over the alert envelopes."""
    job = Notifier(spark, resolve_output_dir(spark, "notifier"), alerts.dry_run_sender)
    job.replay(replay_table(spark, sf_dir, "alert_envelopes"))
    return job.outbox.read().drop("error")


def readings_to_sms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outbox of a notifier that consumes the main job's alert stream."""
    alerts_job = _build_alerts_job(
        spark, sf_dir, resolve_output_dir(spark, "speeding-alerts")
    )
    alerts_job.replay(replay_table(spark, sf_dir, "reading_messages"))
    output_dir = resolve_output_dir(spark, "notifier")
    notifier = Notifier(
        spark, output_dir, alerts.dry_run_sender, decode=alerts.decode_messages
    )
    notifier.catch_up(alerts_job.alerts.read_stream())
    return notifier.outbox.read().select("endpoint", "message")


def stream_restart_resume(
    spark: SparkSession, sf_dir: str, stop: datetime = FIRST_CUTOFF
) -> DataFrame:
    """Simulate restarts and return each violation's alert count and the run that stored it.

    The first run ends at ``stop``, the second reads the rest and the third finds no new data.
    """
    feed = Replay.cut_at(
        read_table(spark, sf_dir, "reading_messages"), "arrived_at", [stop]
    )
    output_dir = resolve_output_dir(spark, "speeding-alerts")
    run_no = lit(1)
    for _ in range(3):
        feed.release()
        job = _build_alerts_job(spark, sf_dir, output_dir)
        job.catch_up(feed.stream)
        run_no += (col(COMMIT) > max(job.table.changes.commits(), default=-1)).cast(
            "int"
        )

    committed = job.table.changes.read_commits(job.table.changes.commits())
    alert_counts = (
        job.alerts.read().groupBy("message_id").agg(count("*").alias("alerts"))
    )
    stored = committed.select(
        "message_id", "shard_id", PLATE, "speed", run_no.alias("run_no")
    )
    return stored.join(alert_counts, "message_id", "left").fillna({"alerts": 0})


def stream_start_at_tip(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = FIRST_CUTOFF,
    stop: datetime = SECOND_CUTOFF,
) -> DataFrame:
    """Return the violations read by a consumer that starts at ``start`` and restarts after ``stop``."""
    feed = Replay.cut_at(
        read_table(spark, sf_dir, "reading_messages"), "arrived_at", [start, stop]
    )
    output_dir = resolve_output_dir(spark, "late-joiner")
    for stream in feed:
        job = ViolationRecorder(spark, output_dir)
        job.skip_backlog(stream)
        job.catch_up(stream)
    return job.table.changes.read().select("message_id", *READING_FIELDS)


def alerts_live_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts of a streaming job that applies the registry change log as it runs."""
    feed = replay_table(spark, sf_dir, "reading_messages")
    changes = feed.alongside(
        read_table(spark, sf_dir, "registry_changes"), "changed_at"
    )
    output_dir = resolve_output_dir(spark, "live-registry")
    job = LiveRegistryAlerts(
        spark, output_dir, partial(_read_registry, spark, sf_dir), changes.released
    )
    job.replay(feed)
    return job.alerts.read().select(
        "message_id", PLATE, "speed", *DRIVER_FIELDS, "change_id"
    )


def missed_alert_redrive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redrive and return alerts for newly stored violations that have no valid alert."""
    missed = recovery.find_missed_violations(
        read_table(spark, sf_dir, "change_envelopes"),
        read_table(spark, sf_dir, "stored_violations"),
        _read_valid_alerts(spark, sf_dir),
    )
    output_dir = resolve_output_dir(spark, "redrive")
    alert_log = CommitLog(spark, f"{output_dir}/alerts", alerts.ALERT_MESSAGE_SCHEMA)
    drivers = _read_registry(spark, sf_dir)
    change_log = read_table(spark, sf_dir, "registry_changes")
    recovery.redrive_alerts(
        missed, drivers, change_log, alert_log, f"{output_dir}/quarantine"
    )
    alert = payload_text(col("value"))
    key = json_tuple(alert, "licensePlate", "iottimestamp").alias(PLATE, "iottimestamp")
    return alert_log.read().select(key, alert.alias("alert"))


def stream_alert_cooldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts sent under a rate limit of one per plate every ten minutes."""
    job = AlertCooldown(
        spark,
        resolve_output_dir(spark, "cooldown"),
        partial(_read_registry, spark, sf_dir),
    )
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.sent.read()


def violations_all_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each violation to all registered drivers of its plate, including co-owners."""
    matched = registry.match_all_drivers(
        _read_violations(spark, sf_dir), _read_registry(spark, sf_dir)
    )
    return matched.select("message_id", *ALERT_FIELDS)


def violations_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the violations that match no driver, with the reason for each."""
    unmatched = registry.find_unmatched_violations(
        _read_violations(spark, sf_dir), _read_registry(spark, sf_dir)
    )
    return unmatched.select("message_id", *READING_FIELDS, "reason")


def batch_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 violations of each five-second batch, with their drivers."""
    return offenders.preview_batches(
        _read_violations(spark, sf_dir), _read_registry(spark, sf_dir)
    )


def alert_records_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every alert record and return it with its validation status."""
    decoded = alerts.decode_envelopes(read_table(spark, sf_dir, "alert_envelopes"))
    records = decoded.dropna(subset="pos")
    return records.select(
        "envelope_id", "pos", "status", "missing_field", *ALERT_FIELDS
    )


def envelope_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in each envelope of the alert and change feeds."""

    def count_feed_records(feed: str) -> DataFrame:
        counts = envelopes.count_records(read_table(spark, sf_dir, f"{feed}_envelopes"))
        return counts.select(lit(feed).alias("feed"), "*")

    return union_all([count_feed_records("alert"), count_feed_records("change")])


def sms_subscriptions(
    spark: SparkSession, sf_dir: str, topic: str = alerts.DEFAULT_TOPIC
) -> DataFrame:
    """Upsert a topic subscription for each alerted phone and return the subscription table."""
    table = SubscriptionTable(spark, resolve_output_dir(spark, "subscriptions"))
    table.upsert(alerts.subscriptions(_read_valid_alerts(spark, sf_dir), topic))
    return table.read()


def topic_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many misdirected messages each phone would receive on one shared topic."""
    return audits.estimate_topic_fanout(_read_valid_alerts(spark, sf_dir))


def alert_recipient_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each past alert's recipient was registered to the plate at violation time."""
    return audits.audit_alert_recipients(
        _read_valid_alerts(spark, sf_dir),
        _read_registry(spark, sf_dir),
        read_table(spark, sf_dir, "registry_changes"),
    )


def alert_delivery_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the daily drop-off at each stage from violation to SMS delivery."""
    readings = parse_readings(read_table(spark, sf_dir, "reading_messages"))
    return audits.compute_alert_funnel(readings, _read_registry(spark, sf_dir))


def _read_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "driver_registry")


def _read_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return find_violations(read_table(spark, sf_dir, "reading_messages"))


def _read_valid_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return alerts.get_valid_alerts(read_table(spark, sf_dir, "alert_envelopes"))


def _build_alerts_job(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> SpeedingAlerts:
    return SpeedingAlerts(spark, output_dir, partial(_read_registry, spark, sf_dir))
