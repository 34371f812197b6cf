"""Tests for dead letters, alert redrive, retention and clock repair on synthetic, often corrupt, data."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, pmod, replace, when, xxhash64

from milepost.jobs import recovery, retention
from milepost.models.clocks import repair_clocks
from milepost.records import alerts
from milepost.records.readings import find_violations, filter_with_event_time
from milepost.sources.commit_log import CommitLog
from milepost.sources.tables import read_table
from milepost.sources.versions import get_current_paths
from milepost.sources.violation_table import ViolationTable
from tests import builders
from tests.builders import at, message, format_timestamp
from tests.comparison import collect_sorted_rows


def test_replay_retains_dead_letters_and_publishes_violations_once(spark, tmp_path):
    payloads = [
        b'[7, "{\\"licensePlate\\":\\"T\\",\\"speed\\":99}", {"licensePlate":"A","speed":90.50}]',
        b'{"LicensePlate":"b","LICENSEPLATE":"B","speed":"80 MPH","Latitude":38.50}',
        b'{"licensePlate":null,"LicensePlate":"C","speed":"80"}',
        b'[{"licensePlate":"D","speed":1e2}, {"licensePlate":"D","speed":"80mphmph"}]',
        b'[{"licensePlate":"E","speed":"80"}, {"lic\xff',
        b'{"licensePlate":"F","speed":"80"}',
    ]
    rows = [(n, "s", "cam", at(), payload) for n, payload in enumerate(payloads)]
    recovered_log = CommitLog(
        spark, f"{tmp_path}/stream", recovery.RECOVERED_MESSAGE_SCHEMA
    )
    for count in (1, len(rows)):
        messages_df = builders.make_df(spark, "reading_messages", rows[:count])
        recovery.replay_dead_letters(messages_df, recovered_log, f"{tmp_path}/letters")
    violations_df = find_violations(recovered_log.read()).select(
        "pos", "licenseplate", "latitude", "speed"
    )
    assert collect_sorted_rows(violations_df) == [
        (0, "B", "38.50", 80),
        (2, "A", None, 90),
    ]
    dead_letters_df = spark.read.parquet(f"{tmp_path}/letters").select(
        "message_id", "payload", "reason"
    )
    expected_reasons = [
        "not_an_object",
        "no_plate",
        "no_plate",
        "not_an_object",
        "not_an_object",
    ]
    assert collect_sorted_rows(dead_letters_df) == list(
        zip(range(5), payloads, expected_reasons)
    )


def test_redrive_sends_missed_alerts_once_and_keeps_unresolved_pending(spark, tmp_path):
    records = [
        builders.change_record("INSERT", 1, licensePlate=plate) for plate in "ABC"
    ]
    retried_envelopes = [
        builders.make_envelope(envelope_id, *records) for envelope_id in (1, 2)
    ]
    feed_df = builders.make_df(spark, "change_envelopes", retried_envelopes)
    empty_df = builders.make_df(spark, "stored_violations", [])
    missed_df = recovery.find_missed_violations(feed_df, empty_df, empty_df)
    alert_log = CommitLog(spark, f"{tmp_path}/alerts", alerts.ALERT_MESSAGE_SCHEMA)

    def redrive(*drivers):
        registry_df = builders.make_df(spark, "driver_registry", list(drivers))
        empty_changes_df = builders.make_df(spark, "registry_changes", [])
        recovery.redrive_alerts(
            missed_df, registry_df, empty_changes_df, alert_log, f"{tmp_path}/waiting"
        )
        pending_df = spark.read.parquet(
            *get_current_paths(spark, f"{tmp_path}/waiting")
        )
        return collect_sorted_rows(pending_df.select("licenseplate", "reason"))

    known_drivers = [
        ("Sam", "Rivera", "A", "2025550101"),
        ("Kim", None, "B", "2025550102"),
    ]
    assert redrive(*known_drivers) == [("B", "incomplete_driver"), ("C", "no_driver")]
    assert redrive(*known_drivers, ("Al", "Lee", "C", "2025550103")) == [
        ("B", "incomplete_driver")
    ]
    decoded_df = alerts.decode_messages(alert_log.read())
    assert collect_sorted_rows(decoded_df.select("licenseplate", "status")) == [
        ("A", "ok"),
        ("C", "ok"),
    ]


def test_retention_interrupted_after_archiving_resumes_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def make_violation(plate, day=0, **overrides):
        reading = builders.make_reading(
            licensePlate=plate, iottimestamp=format_timestamp(at(days=day)), speed=88
        )
        return reading | overrides

    rows = [
        make_violation("dropped"),
        make_violation("held", city=None),
        make_violation("kept", day=2),
        make_violation("moved", day=1),
    ]
    table = ViolationTable(spark, f"{tmp_path}/table")
    table.load(
        builders.make_df(
            spark, "stored_violations", [tuple(row.values()) for row in rows]
        )
    )
    body = builders.make_legacy_archive_record(**rows[0])
    objects_df = builders.make_df(spark, "archive_objects", [(1, at(), body)])
    archive = CommitLog(spark, f"{tmp_path}/archive", "line STRING", "text")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "upsert", lambda deletions: 1 / 0)
        retention.archive_expired_violations(table, objects_df, archive, at(days=2))
    assert (table.read().count(), archive.read().count()) == (4, 1)

    actions_df = retention.archive_expired_violations(
        table, objects_df, archive, at(days=2)
    )
    assert all(row.licenseplate == row.action for row in actions_df.collect())
    assert [
        json.loads(line) for (line,) in collect_sorted_rows(archive.read())
    ] == rows[3:]
    snapshot_df = spark.read.parquet(*table.snapshots.paths()).select("licenseplate")
    assert collect_sorted_rows(snapshot_df) == [("held",), ("kept",)]


def test_each_clock_fault_is_classified_and_repaired(spark):
    noon = at(hours=12)
    epoch_seconds = str(int(noon.timestamp()))
    expected_faults = {
        format_timestamp(noon): "none",
        format_timestamp(at(hours=12, seconds=61)): "none",
        format_timestamp(at(hours=12, seconds=61.000001)): "ahead",
        "2024-03-04T12:00:00.0Z": "format",
        **dict.fromkeys(
            [epoch_seconds, epoch_seconds + "000", epoch_seconds + "000000"], "format"
        ),
        "0000000001": "reset",
        "1970-12-31 23:59:59": "reset",
        **dict.fromkeys(
            [
                None,
                epoch_seconds + "0",
                "2024-03-04T12:00:00",
                f"{format_timestamp(noon)}Z",
            ],
            "missing",
        ),
    }
    arrived_at = noon + timedelta(seconds=1)
    rows = [
        message(n, arrived_at, iottimestamp=timestamp)
        for n, timestamp in enumerate(expected_faults)
    ]
    rows += [
        message(90, at(days=5), iottimestamp=None),
        (91, "s", "cam", arrived_at, b"[]"),
    ]
    repaired_table = filter_with_event_time(
        repair_clocks(builders.make_df(spark, "reading_messages", rows))
    ).toArrow()
    assert len(repaired_table) == len(expected_faults) + 1
    for row in repaired_table.to_pylist():
        assert row["fault"] == expected_faults[row["sent_timestamp"]]
        assert row["clocked_at"] == row["repaired_time"]
        assert row["repaired_time"] == (
            row["clock_time"] if row["fault"] == "none" else noon
        )


def test_constant_clock_offset_recovers_event_time_of_delayed_message(spark):
    minute_pairs = [(n, n) for n in range(9)] + [(20, 50)]
    rows = [
        message(
            event_minute,
            at(minutes=arrival_minute),
            iottimestamp=format_timestamp(at(hours=5, minutes=event_minute)),
        )
        for event_minute, arrival_minute in minute_pairs
    ]
    repaired_rows = (
        repair_clocks(builders.make_df(spark, "reading_messages", rows))
        .toArrow()
        .to_pylist()
    )
    assert all(
        row["repaired_time"] == at(minutes=row["message_id"]) for row in repaired_rows
    )


def test_imputed_event_times_are_more_accurate_than_arrival_times(spark, sample_tables):
    messages_df = read_table(spark, sample_tables, "reading_messages")
    is_holdout = pmod(xxhash64("message_id"), lit(50)) == 0
    expected_pdf = (
        repair_clocks(messages_df)
        .where(is_holdout & (col("fault") == "none"))
        .toPandas()
    )
    without_timestamp = replace(
        col("payload").cast("string"), lit("iottimestamp"), lit("hidden")
    )
    masked_payload = when(is_holdout, without_timestamp.cast("binary")).otherwise(
        col("payload")
    )
    imputed_pdf = (
        repair_clocks(messages_df.withColumn("payload", masked_payload))
        .where(is_holdout)
        .toPandas()
    )
    joined_pdf = expected_pdf.merge(
        imputed_pdf, on="message_id", suffixes=("", "_guessed")
    )
    errors = (joined_pdf.repaired_time_guessed - joined_pdf.clock_time).abs()
    assert len(joined_pdf) > 150 and (errors <= timedelta(seconds=2)).mean() >= 0.8
    assert (
        errors.median()
        <= 0.75 * (joined_pdf.arrived_at - joined_pdf.clock_time).abs().median()
    )
