"""Tests for streaming jobs across micro-batches. All people, plates and messages are synthetic."""

import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from milepost.operators.joins import union_all
from milepost.plans.alerting import stream_restart_resume
from milepost.records import changes, envelopes
from milepost.records.alerts import send_notifications, dry_run_sender
from milepost.schemas import MESSAGE_SCHEMA, READING_FIELDS, REGISTRY_SCHEMA
from milepost.sources.commit_log import CommitLog
from milepost.sources.tables import read_registry, read_table
from milepost.streaming.aggregates import CityWindows
from milepost.streaming.alert_match import AlertStoreMatch, union_inserts_and_alerts
from milepost.streaming.alerting import (
    LiveRegistryAlerts,
    SpeedingAlerts,
    ViolationRecorder,
)
from milepost.streaming.anomalies import AnomalyScores
from milepost.streaming.change_feed import Archiver, ChangeCapture, Replica
from milepost.streaming.cooldown import AlertCooldown
from milepost.streaming.devices import DeviceSilences, ReceivedCounts
from milepost.streaming.notifier import Notifier
from milepost.streaming.relay import Relay
from milepost.streaming.trips import PlateTrips
from tests import builders
from tests.builders import (
    InputStream,
    alert,
    alert_record,
    at,
    change_record,
    make_envelope,
    message,
    format_timestamp,
)
from tests.comparison import collect_sorted_rows

SAMPLE_DRIVER = ("Sam", "Rivera", "AB-123", "2025550101")


@pytest.fixture
def inbox(spark, tmp_path):
    return InputStream(spark, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def load_registry(spark):
    return lambda: builders.make_df(spark, REGISTRY_SCHEMA, [SAMPLE_DRIVER])


def ids(log):
    return sorted(row.message_id for row in log.read().collect())


def test_alert_contains_its_reading_and_first_matching_driver(spark, inbox, folder):
    drivers = [
        SAMPLE_DRIVER,
        SAMPLE_DRIVER,
        ("Zoë", "Abel", "AB-123", None),
        ("Al", None, "AB-123", "1"),
    ]
    job = SpeedingAlerts(
        spark, folder, lambda: builders.make_df(spark, REGISTRY_SCHEMA, drivers)
    )
    non_alerting_messages = [
        message(3, speed="75"),
        message(4, licensePlate="ab-123"),
        message(5, licensePlate=None),
    ]
    job.catch_up(
        inbox.add(message(1, city=None), message(2, city=None), *non_alerting_messages)
    )

    sent_alerts = job.alerts.read().collect()
    assert len({uuid.UUID(row.key) for row in sent_alerts}) == 2
    assert {row.value.decode() for row in sent_alerts} == {
        '{"iottimestamp":"2024-03-04 10:00:00.120000","licensePlate":"AB-123",'
        '"longitude":"-71.500000","latitude":"42.250000","state":"Ohio","speed":88,'
        '"first_name":"Zoë","last_name":"Abel"}'
    }
    assert [row[1] for row in collect_sorted_rows(job.table.violations())] == [
        "AB-123",
        "ab-123",
        None,
    ]


def test_running_job_picks_up_new_drivers(spark, inbox, folder, tmp_path):
    registry_dir = tmp_path / "registry"
    registry_dir.mkdir()
    pq.write_table(
        builders.make_arrow_table(REGISTRY_SCHEMA, []), registry_dir / "0.parquet"
    )
    job = SpeedingAlerts(
        spark,
        folder,
        lambda: read_registry(spark, "parquet", {"path": str(registry_dir)}),
    )
    query = job.start(inbox.add(message(1)), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        pq.write_table(
            builders.make_arrow_table(REGISTRY_SCHEMA, [SAMPLE_DRIVER]),
            registry_dir / "1.parquet",
        )
        inbox.add(message(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert ids(job.alerts) == [2]
    assert ids(job.table.changes) == [1, 2]


def test_failure_between_table_and_alert_writes_creates_no_duplicates(
    spark, inbox, folder, load_registry
):
    def raise_registry_error():
        raise ConnectionError("the registry is down")

    with pytest.raises(StreamingQueryException, match="the registry is down"):
        SpeedingAlerts(spark, folder, raise_registry_error).catch_up(
            inbox.add(message(1))
        )
    job = SpeedingAlerts(spark, folder, load_registry)
    assert (ids(job.table.changes), ids(job.alerts)) == ([1], [])
    job.catch_up(inbox.add(message(2)))
    assert ids(job.table.changes) == ids(job.alerts) == [1, 2]


def test_new_application_can_reuse_existing_sinks(spark, inbox, folder, load_registry):
    old_job = SpeedingAlerts(spark, folder, load_registry)
    old_job.catch_up(inbox.add(message(1)))
    old_job.catch_up(inbox.add(message(2)))
    new_job = SpeedingAlerts(
        spark, f"{folder}-2", load_registry, old_job.table, old_job.alerts
    )
    new_job.skip_backlog(inbox.stream)
    new_job.catch_up(inbox.add(message(3, speed="99")))
    assert ids(old_job.alerts) == [1, 2, 3]
    assert [row.speed for row in old_job.table.violations().collect()] == [99]


def test_two_applications_can_interleave_writes_to_shared_sinks(
    spark, inbox, folder, load_registry
):
    live_job = SpeedingAlerts(spark, folder, load_registry)
    backfill_job = SpeedingAlerts(
        spark, f"{folder}-2", load_registry, live_job.table, live_job.alerts
    )
    live_job.catch_up(inbox.add(message(1, iottimestamp="1")))
    backfill_job.catch_up(
        InputStream(spark, Path(folder)).add(message(2, iottimestamp="2"))
    )
    SpeedingAlerts(spark, folder, load_registry).catch_up(
        inbox.add(message(3, iottimestamp="3"))
    )
    assert ids(live_job.table) == ids(live_job.alerts) == [1, 2, 3]


def test_skip_backlog_retry_after_crash_skips_only_original_backlog(
    spark, inbox, folder, monkeypatch
):
    original_foreach_batch = DataStreamWriter.foreachBatch
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            DataStreamWriter,
            "foreachBatch",
            lambda self, _: original_foreach_batch(self, lambda *_: 1 / 0),
        )
        ViolationRecorder(spark, folder).skip_backlog(inbox.add(message(1)))
    job = ViolationRecorder(spark, folder)
    job.skip_backlog(inbox.add(message(2)))
    job.catch_up(inbox.stream)
    assert ids(job.table.changes) == [2]


def test_skip_backlog_on_empty_stream_records_start_position(spark, inbox, folder):
    job = ViolationRecorder(spark, folder)
    job.skip_backlog(inbox.stream)
    job.skip_backlog(inbox.add(message(1)))
    job.catch_up(inbox.stream)
    assert ids(job.table.changes) == [1]


def test_restart_resume_counts_first_run_with_no_violations(spark, tmp_path):
    messages = [message(1, speed="50"), message(2, at(days=20))]
    result_df = stream_restart_resume(
        spark, builders.write_tables(tmp_path, reading_messages=messages)
    )
    assert collect_sorted_rows(result_df.select("message_id", "run_no")) == [(2, 2)]


def test_job_processes_union_of_shard_streams(spark, inbox, folder, tmp_path_factory):
    other_shard = InputStream(spark, tmp_path_factory.mktemp("shard"))
    job = ViolationRecorder(spark, folder)
    job.catch_up(union_all([inbox.add(message(1)), other_shard.add(message(2))]))
    assert ids(job.table.changes) == [1, 2]


def test_registry_changes_between_batches_affect_only_later_alerts(
    spark, inbox, folder, load_registry
):
    registry_changes = []
    job = LiveRegistryAlerts(
        spark,
        folder,
        load_registry,
        lambda: builders.make_df(spark, "registry_changes", registry_changes),
    )
    query = job.start(inbox.add(message(1)), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        registry_changes += [
            (1, at(seconds=3), "set", "AB-123", "Kim"),
            (2, at(seconds=4), "delete", "AB-123"),
        ]
        inbox.add(message(2), message(3), message(4))
        query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = job.alerts.read().select("message_id", "first_name")
    assert collect_sorted_rows(alerts_df) == [(1, "Sam"), (2, "Sam"), (3, "Kim")]


def test_notifier_sends_each_record_once_and_logs_failures_and_rejects(
    spark, tmp_path, folder
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def record_and_send(endpoint, text, key):
        Path(calls_dir, uuid.uuid4().hex).write_text(endpoint)
        dry_run_sender(endpoint, text, key)

    valid_record, invalid_phone, missing_name = map(
        alert_record, (alert(), alert(myphone="n/a"), alert(last_name=None))
    )
    feed = InputStream(spark, tmp_path, "alert_envelopes")
    job = Notifier(spark, folder, record_and_send)
    job.catch_up(
        feed.add(
            make_envelope(1, valid_record, invalid_phone, missing_name, valid_record),
            make_envelope(2),
            (3, at(), "{"),
        )
    )
    job.catch_up(feed.add(make_envelope(4, valid_record)))
    job.catch_up(feed.stream)

    outbox_rows = collect_sorted_rows(
        job.outbox.read().select("envelope_id", "pos", "status")
    )
    assert outbox_rows == [
        (1, 0, "sent"),
        (1, 1, "failed"),
        (1, 3, "sent"),
        (4, 0, "sent"),
    ]
    assert sorted(path.read_text() for path in calls_dir.iterdir()) == 3 * [
        "+12025550101"
    ] + ["+1n/a"]
    assert collect_sorted_rows(job.quarantine.read().drop("raw")) == [
        (1, 2, "missing_field"),
        (3, None, "broken_envelope"),
    ]
    assert collect_sorted_rows(job.report.read()) == [
        (1, 4, 1),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, 0),
    ]
    assert [row.subscribed_at.second for row in job.subscriptions.read().collect()] == [
        1,
        1,
    ]


def test_notifications_are_sent_concurrently_with_stable_idempotency_keys(spark):
    def simulate_timeout(endpoint, text, key):
        start_time = time.monotonic()
        time.sleep(0.5)
        raise TimeoutError(f"{key} {start_time} {time.monotonic()}")

    schema = "envelope_id BIGINT, pos INT, endpoint STRING, message STRING"
    notifications_df = builders.make_df(
        spark, schema, [(7, pos, "+1", "hi") for pos in range(6)]
    ).coalesce(1)
    for _ in range(2):
        calls = [
            row.error.split()[1:]
            for row in send_notifications(
                notifications_df, simulate_timeout, at_once=3
            ).collect()
        ]
        assert [key for key, _, _ in calls] == [f"7:{pos}" for pos in range(6)]
        intervals = [(float(start), float(end)) for _, start, end in calls]
        assert (
            max(
                sum(start <= instant < end for start, end in intervals)
                for instant, _ in intervals
            )
            == 3
        )


def test_archiver_quarantines_remove_events_and_is_idempotent(spark, tmp_path, folder):
    feed = InputStream(spark, tmp_path, "change_envelopes")
    events = [
        change_record(event_name, n)
        for n, event_name in enumerate(["INSERT", "MODIFY", "REMOVE"])
    ]
    job = Archiver(spark, folder)
    job.catch_up(feed.add(make_envelope(1, *events)))
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.archive.read()) == 2 * [
        (builders.make_legacy_archive_record(),)
    ]
    assert collect_sorted_rows(job.quarantine.read().drop("raw")) == [
        (1, 2, "no_image")
    ]
    assert collect_sorted_rows(job.report.read()) == [(1, 3, 1)]


def test_relay_scans_each_batch_once(spark, inbox, folder):
    for message_id in range(3):
        inbox.add(message(message_id))
    query = Relay(
        spark, folder, CommitLog(spark, f"{folder}-out", MESSAGE_SCHEMA)
    ).start(inbox.stream)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert sorted(task_counts) == [1, 3]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_relay_preserves_nulls_and_duplicates_and_skips_empty_batches(
    spark, inbox, folder
):
    sink = CommitLog(spark, f"{folder}-out", MESSAGE_SCHEMA)
    job = Relay(spark, folder, sink)
    job.catch_up(inbox.add())
    assert sink.commits() == []
    # The null, empty and corrupt payloads are synthetic test data.
    edge_case_rows = [
        (1, None, None, None, payload) for payload in (None, b"", b"\xff{", b"\xff{")
    ]
    inbox.add()
    job.catch_up(inbox.add(*edge_case_rows))
    assert collect_sorted_rows(sink.read()) == collect_sorted_rows(
        builders.make_df(spark, MESSAGE_SCHEMA, edge_case_rows)
    )


def test_cdc_replica_matches_source_table(spark, inbox, folder):
    capture = ChangeCapture(spark, folder)
    replica = Replica(spark, f"{folder}-replica")
    capture.catch_up(
        inbox.add(message(1), message(2), message(3, licensePlate="CD-777"))
    )
    capture.catch_up(
        inbox.add(message(4), message(5, speed="90"), message(6, speed="91"))
    )
    replica.catch_up(capture.feed.read_stream())
    assert ids(capture.feed) == [1, 3, 5, 6]
    assert collect_sorted_rows(
        replica.copy.read().select(*READING_FIELDS)
    ) == collect_sorted_rows(capture.table.violations())


def test_archive_contains_each_complete_cdc_record_once(spark, inbox, folder):
    capture = ChangeCapture(spark, folder)
    archiver = Archiver(spark, f"{folder}-archiver")
    for batch in (
        [message(1), message(2)],
        [message(3, speed="90"), message(4, city=None)],
    ):
        capture.catch_up(inbox.add(*batch))
        archiver.catch_up(capture.feed.read_stream())
    expected_lines = [
        (builders.make_legacy_archive_record(speed=speed),) for speed in (88, 90)
    ]
    assert collect_sorted_rows(archiver.archive.read()) == expected_lines
    assert collect_sorted_rows(archiver.quarantine.read().drop("raw")) == [
        (4, 0, "missing_attribute")
    ]


def test_archiver_retains_raw_text_only_for_rejected_records(spark, awkward, folder):
    feed_df = read_table(spark, awkward, "change_envelopes")
    batch_df = Archiver(spark, folder).transform(feed_df)
    expected_rejects = collect_sorted_rows(
        envelopes.get_rejected_records(changes.decode_envelopes(feed_df))
    )
    assert (
        expected_rejects
        and collect_sorted_rows(envelopes.get_rejected_records(batch_df))
        == expected_rejects
    )
    assert collect_sorted_rows(
        batch_df.where(envelopes.is_ok()).select("raw").distinct()
    ) == [(None,)]


def test_cooldown_and_suppressed_count_persist_across_restarts(
    spark, inbox, folder, load_registry
):
    for minutes in ([0, 4], [9], [10, 10, 19], [25]):
        job = AlertCooldown(spark, folder, load_registry)
        job.catch_up(
            inbox.add(*[message(m + n, at(minutes=m)) for n, m in enumerate(minutes)])
        )
    sent_df = job.sent.read().select("message_id", "suppressed_before")
    assert collect_sorted_rows(sent_df) == [(0, 0), (10, 2), (25, 2)]


def test_late_reading_merges_two_trips(spark, inbox, folder):
    def make_message(message_id, minute, device):
        return message(
            message_id, device=device, iottimestamp=format_timestamp(at(minutes=minute))
        )

    job = PlateTrips(spark, folder)
    job.catch_up(
        inbox.add(
            make_message(1, 10, "a"), make_message(2, 70, "a"), make_message(3, 71, "b")
        )
    )
    assert collect_sorted_rows(job.trips.read().select("passes", "devices")) == [
        (1, 1),
        (2, 2),
    ]
    job.catch_up(
        inbox.add(
            make_message(4, 40, "b"), make_message(5, 10, "c"), make_message(6, 5, "d")
        )
    )
    assert collect_sorted_rows(job.trips.read().select("passes", "devices")) == [(5, 3)]


def test_trip_lookup_spans_midnight_and_skips_unrelated_days(spark, inbox, folder):
    job = PlateTrips(spark, folder)
    for minutes in ([-9000, -20, 5000], [10]):
        job.catch_up(
            inbox.add(
                *[
                    message(m, iottimestamp=format_timestamp(at(minutes=m)))
                    for m in minutes
                ]
            )
        )
    assert collect_sorted_rows(job.trips.read().select("passes")) == [(1,), (1,), (2,)]
    lookup_df = builders.make_df(
        spark, "licenseplate STRING, clocked_at TIMESTAMP", [("AB-123", at())]
    )
    assert collect_sorted_rows(
        job.trips.near(lookup_df, before=9).select("passes")
    ) == [(2,)]


def test_ongoing_device_silence_is_reported_with_null_end(spark, inbox, folder):
    def ingest_and_get_silence_hours(*arrivals):
        job.catch_up(
            inbox.add(
                *[message(hour, at(hours=hour), device) for device, hour in arrivals]
            )
        )
        silences = collect_sorted_rows(job.silences.read())
        return [
            (device, start.hour, end and end.hour) for device, start, end in silences
        ]

    job = DeviceSilences(spark, folder)
    assert ingest_and_get_silence_hours(("a", 0), ("c", 1), ("b", 6)) == []
    assert ingest_and_get_silence_hours(("b", 8)) == [("a", 0, None), ("c", 1, None)]
    # Device c's message comes from a lagging shard.
    assert ingest_and_get_silence_hours(("a", 9), ("c", 7)) == [("a", 0, 9)]


def test_out_of_order_messages_split_silences_without_false_positives(
    spark, inbox, folder
):
    on_time_hours = {
        "steady": [0, 5, 10, 15, 20],
        "split": [0, 20],
        "new": [20],
        "gone": [0],
    }
    late_hours = {"steady": [1], "split": [8, 12], "new": [3], "gone": [0, 2]}
    job = DeviceSilences(spark, folder)
    for hours_by_device in (on_time_hours, late_hours, {"split": [15]}):
        rows = [
            message(hour, at(hours=hour), device)
            for device in hours_by_device
            for hour in hours_by_device[device]
        ]
        job.catch_up(inbox.add(*rows))
    silences = collect_sorted_rows(job.silences.read())
    silence_hours = [
        (device, start.hour, end and end.hour) for device, start, end in silences
    ]
    assert silence_hours == [("gone", 2, None), ("new", 3, 20), ("split", 0, 8)]


@pytest.mark.parametrize(
    ("expected", "completed"), [(0, None), (3, 3), (5, None), (5000, None)]
)
def test_expected_message_count_can_be_reached_in_later_batch(
    spark, inbox, folder, expected, completed
):
    job = ReceivedCounts(spark, folder, expected)
    job.catch_up(inbox.add(message(1), message(2)))
    job.catch_up(inbox.add(message(4), message(3)))
    ((_, received_count, is_complete, completed_at),) = collect_sorted_rows(
        job.counts.read()
    )
    assert (received_count, is_complete, completed_at and completed_at.second) == (
        4,
        bool(completed),
        completed,
    )


def test_late_early_and_untimed_readings_are_quarantined(spark, inbox, folder):
    timestamps = [
        format_timestamp(at(minutes=minutes)) for minutes in (-11, -10, 10, 11)
    ] + ["noon"]
    job = CityWindows(spark, folder)
    job.catch_up(
        inbox.add(
            *[
                message(n, at(), iottimestamp=timestamp)
                for n, timestamp in enumerate(timestamps)
            ]
        )
    )
    quarantined_df = job.strays.read().select("message_id", "reason")
    assert collect_sorted_rows(quarantined_df) == [
        (0, "late"),
        (3, "early"),
        (4, "untimed"),
    ]


def test_on_time_reading_is_counted_regardless_of_shard_lag(spark, inbox, folder):
    job = CityWindows(spark, folder)
    for message_id, day in enumerate([0, 1, 2, 0]):
        job.catch_up(
            inbox.add(
                message(
                    message_id,
                    at(days=day),
                    iottimestamp=format_timestamp(at(days=day)),
                )
            )
        )
    assert [row[3] for row in collect_sorted_rows(job.table.read())] == [2, 1, 1]
    assert job.strays.read().isEmpty()


@pytest.mark.parametrize("kind", [CityWindows, AnomalyScores])
def test_hourly_totals_persist_in_state_store(spark, inbox, folder, kind):
    for message_id, day in enumerate([0, 2, 0]):
        input_message = message(
            message_id, at(days=day), iottimestamp=format_timestamp(at(days=day))
        )
        kind(spark, folder).catch_up(inbox.add(input_message))
    state_df = spark.read.format("statestore").load(kind(spark, folder).checkpoint.path)
    assert sorted(row.value[0] for row in state_df.collect()) == [1, 2]


def test_insert_is_emitted_before_matching_alerts_arrive(spark, tmp_path, folder):
    change_feed, alert_feed = (
        InputStream(spark, tmp_path, f"{feed_name}_envelopes")
        for feed_name in ("change", "alert")
    )
    events_df = union_inserts_and_alerts(
        change_feed.add(make_envelope(0, change_record("INSERT", 1))), alert_feed.stream
    )
    job = AlertStoreMatch(spark, folder)
    job.catch_up(events_df)
    assert collect_sorted_rows(job.matches.read().select("alerts")) == [(0,)]
    alert_feed.add(
        *[
            make_envelope(offset_seconds, alert_record(alert()))
            for offset_seconds in (-901, -900, 900, 901)
        ]
    )
    job.catch_up(events_df)
    assert collect_sorted_rows(job.matches.read().select("alerts")) == [(2,)]
