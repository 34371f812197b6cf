"""Ingestion plans for raw messages, device files and the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milepost.jobs import preparation, recovery
from milepost.models.clocks import repair_clocks
from milepost.records import master, readings, sightings
from milepost.schemas import MESSAGE_SCHEMA, READING_FIELDS
from milepost.scratch import resolve_output_dir
from milepost.sources.commit_log import CommitLog
from milepost.sources.csv_files import read_sightings
from milepost.sources.streams import Channel
from milepost.sources.tables import read_table, replay_table
from milepost.sources.versions import publish
from milepost.streaming.relay import Relay

# Maps message columns to the names used in a partner team's JSON files.
PARTNER_COLUMN_MAPPING = {
    "message_id": "id",
    "shard_id": "shard",
    "client_id": "device",
    "arrived_at": "arrival",
    "payload": "data",
}


def readings_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the messages of all shards into readings; malformed messages yield nulls."""
    parsed = readings.parse_readings(read_table(spark, sf_dir, "reading_messages"))
    return parsed.select("message_id", "shard_id", *READING_FIELDS)


def readings_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's plate, time and speed as both raw and typed values."""
    return readings.parse_speed_readings(read_table(spark, sf_dir, "reading_messages"))


def speeding_violations(
    spark: SparkSession, sf_dir: str, speed_limit: int = readings.SPEED_LIMIT
) -> DataFrame:
    """Return every reading above the speed limit, whether or not its driver is known."""
    violations = readings.find_violations(
        read_table(spark, sf_dir, "reading_messages"), speed_limit
    )
    return violations.select("message_id", *READING_FIELDS)


def violating_plates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plate of every violation, including duplicates, as input for driver lookups."""
    return readings.select_violation_plates(speeding_violations(spark, sf_dir))


def stream_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relay messages to JSON with renamed columns, then to ORC, and read them back."""
    output_dir = resolve_output_dir(spark, "relay")
    json_channel = Channel(
        "json", {"path": f"{output_dir}/json"}, PARTNER_COLUMN_MAPPING
    )
    orc_channel = Channel("orc", {"path": f"{output_dir}/orc"})
    feed = replay_table(spark, sf_dir, "reading_messages")
    Relay(spark, f"{output_dir}/outbound", json_channel.sink(spark)).replay(feed)
    Relay(spark, f"{output_dir}/inbound", orc_channel.sink(spark)).catch_up(
        json_channel.read(spark)
    )
    relayed = CommitLog(
        spark, orc_channel.options["path"], MESSAGE_SCHEMA, "orc"
    ).read()
    return relayed.withColumn("payload_hex", F.hex("payload")).drop("payload")


def dead_letter_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay dead letters and return the recovered violations as the main job parses them."""
    output_dir = resolve_output_dir(spark, "dead-letters")
    recovered_log = CommitLog(
        spark, f"{output_dir}/recovered", recovery.RECOVERED_MESSAGE_SCHEMA
    )
    messages = read_table(spark, sf_dir, "reading_messages")
    recovery.replay_dead_letters(messages, recovered_log, f"{output_dir}/letters")
    recovered = readings.parse_readings(recovered_log.read())
    return recovered.select(
        col("letter_id").alias("message_id"), "pos", *READING_FIELDS
    )


def device_clock_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a reporting table and return each reading's clock fault and corrected time."""
    repaired = repair_clocks(read_table(spark, sf_dir, "reading_messages"))
    raw_timestamp = col("sent_timestamp").alias("iottimestamp")
    table = publish(repaired, resolve_output_dir(spark, "repaired-readings"))
    return table.select(
        "message_id", raw_timestamp, "clock_time", "fault", "repaired_time"
    )


def sightings_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consolidate device sightings into CSV files and read them back by column position."""
    csv_dir = f"{resolve_output_dir(spark, 'sightings')}/files"
    preparation.consolidate_sightings(
        read_table(spark, sf_dir, "sighting_lines"), csv_dir
    )
    return read_sightings(spark, csv_dir, header=False)


def sightings_first_rows(
    spark: SparkSession, sf_dir: str, count: int = 10
) -> DataFrame:
    """Return the first ``count`` data lines of each sightings file, for a trial replay."""
    lines = sightings.limit_lines_per_file(
        read_table(spark, sf_dir, "sighting_lines"), count
    )
    return lines.select("file_id", "line_no", "row_no", "line_text")


def sightings_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish device CSV lines as messages and read them back as the main job would."""
    lines = read_table(spark, sf_dir, "sighting_lines")
    output_dir = resolve_output_dir(spark, "published")
    message_log = CommitLog(spark, f"{output_dir}/messages", MESSAGE_SCHEMA)
    preparation.publish_sightings(lines, message_log, f"{output_dir}/quarantine")
    return readings.parse_raw_readings(message_log.read()).select(*READING_FIELDS)


def sightings_backfill_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill violations from device CSV files, with drivers, into a date-partitioned table."""
    return preparation.backfill_violations(
        read_table(spark, sf_dir, "sighting_lines"),
        read_table(spark, sf_dir, "driver_registry"),
        resolve_output_dir(spark, "backfill"),
    ).rows


def master_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the master table through CSV, preserving multi-line addresses and quotes."""
    records = read_table(spark, sf_dir, "master_records")
    return preparation.export_master(records, resolve_output_dir(spark, "master")).rows


def master_split_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the master table into registry and sightings rows, labelled by ``target``."""
    records = read_table(spark, sf_dir, "master_records")
    registry_output, sightings_output = preparation.split_master(
        records, resolve_output_dir(spark, "split")
    )
    return registry_output.rows.select(
        lit("registry").alias("target"), "*"
    ).unionByName(
        sightings_output.rows.withColumn("target", lit("sightings")),
        allowMissingColumns=True,
    )


def master_synthesize(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Generate a synthetic master table with the original's row count and export it as CSV."""
    row_count = read_table(spark, sf_dir, "master_records").count()
    synthetic = master.synthesize_master(spark, row_count, seed)
    preparation.export_master(synthetic, resolve_output_dir(spark, "invented"))
    return synthetic
