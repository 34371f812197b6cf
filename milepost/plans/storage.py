"""Storage plans for the keyed violation table, its change feed and the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_tuple, lit, when

from milepost.functions.payloads import first_missing_key
from milepost.jobs import archive_upkeep, retention
from milepost.records import changes
from milepost.records.archive import format_archive_line
from milepost.schemas import READING_FIELDS, READING_KEYS, VIOLATION_KEY
from milepost.scratch import resolve_output_dir
from milepost.sources.commit_log import CommitLog
from milepost.sources.tables import read_table, replay_table
from milepost.sources.violation_table import ViolationTable
from milepost.streaming.alerting import ViolationRecorder
from milepost.streaming.change_feed import Archiver, ChangeCapture, Replica

RETENTION_CUTOFF = datetime(2024, 2, 5, tzinfo=UTC)


def violation_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stream's violations into the violation table and return the result."""
    job = ViolationRecorder(spark, resolve_output_dir(spark, "recorder"))
    job.table.load(read_table(spark, sf_dir, "stored_violations"))
    job.replay(replay_table(spark, sf_dir, "reading_messages"))
    return job.table.violations()


def readings_to_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture and archive the stream's table changes, returning each with its archive line."""
    capture = ChangeCapture(spark, resolve_output_dir(spark, "change-capture"))
    capture.table.load(read_table(spark, sf_dir, "stored_violations"))
    capture.replay(replay_table(spark, sf_dir, "reading_messages"))
    archiver = Archiver(spark, resolve_output_dir(spark, "archiver"))
    archiver.catch_up(capture.feed.read_stream())
    line = when(first_missing_key(READING_KEYS).isNull(), format_archive_line())
    return capture.feed.read().select(
        "message_id", "event_name", "old_speed", line.alias("line")
    )


def violation_retention(
    spark: SparkSession, sf_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive violations older than ``cutoff`` and report the outcome for each stored violation."""
    stored = read_table(spark, sf_dir, "stored_violations")
    output_dir = resolve_output_dir(spark, "retention")
    table = ViolationTable(spark, f"{output_dir}/violations")
    archive = CommitLog(spark, f"{output_dir}/archive", "line STRING", "text")
    table.load(stored)
    objects = read_table(spark, sf_dir, "archive_objects")
    actions = retention.archive_expired_violations(table, objects, archive, cutoff)
    join_keys = list(VIOLATION_KEY)
    archive_keys = json_tuple("line", "licensePlate", "iottimestamp").alias(*join_keys)
    return (
        stored.select(*join_keys)
        .join(actions, join_keys, "left")
        .join(
            table.read().select(*join_keys, lit(True).alias("in_table")),
            join_keys,
            "left",
        )
        .join(archive.read().select(archive_keys, "line"), join_keys, "left")
        .fillna({"action": "kept", "in_table": False})
    )


def change_feed_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the change feed and return the resulting JSON lines."""
    job = Archiver(spark, resolve_output_dir(spark, "archiver"))
    job.replay(replay_table(spark, sf_dir, "change_envelopes"))
    return job.archive.read()


def change_feed_replica(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change feed to a replica of the stored violations and return the result."""
    job = Replica(spark, resolve_output_dir(spark, "replica"))
    job.copy.load(read_table(spark, sf_dir, "stored_violations"))
    job.replay(replay_table(spark, sf_dir, "change_envelopes"))
    return job.copy.read().select(*READING_FIELDS)


def change_records_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each change record into a row with its validation status for archiving."""
    decoded = changes.decode_envelopes(read_table(spark, sf_dir, "change_envelopes"))
    return decoded.dropna(subset="pos").select(
        "envelope_id", "pos", "event_name", "sequence_number", "status", *READING_FIELDS
    )


def archive_recover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all records and malformed fragments from the legacy archive files."""
    objects = read_table(spark, sf_dir, "archive_objects")
    return archive_upkeep.recover_archive(
        objects, resolve_output_dir(spark, "recovered")
    )


def archive_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the legacy archive to the latest version of each violation, partitioned by date."""
    objects = read_table(spark, sf_dir, "archive_objects")
    return archive_upkeep.compact_archive(
        objects, resolve_output_dir(spark, "compacted")
    ).rows


def archive_store_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the archive with the violation table, counting daily matches and mismatches."""
    return archive_upkeep.reconcile_archive(
        read_table(spark, sf_dir, "archive_objects"),
        read_table(spark, sf_dir, "stored_violations"),
        resolve_output_dir(spark, "disagreements"),
    )
