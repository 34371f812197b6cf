"""Tests for table, file and stream sources. All data is synthetic."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, to_date, when

from milepost import scratch
from milepost.folders import Folder
from milepost.records import registry
from milepost.schemas import MESSAGE_SCHEMA, REGISTRY_SCHEMA, VIOLATION_KEY
from milepost.session import default_settings
from milepost.sources.commit_log import Batch, CommitLog
from milepost.sources.csv_files import read_sighting_lines, read_sightings
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.replay import Replay
from milepost.sources.streams import Channel
from milepost.sources.tables import read_registry, read_table
from milepost.sources.versions import DailyTable, publish
from milepost.sources.violation_table import ViolationTable
from tests import builders
from tests.comparison import get_physical_plan, collect_sorted_rows

VERSIONED_SCHEMA = "key STRING, version INT, value STRING"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"])
    table.load(
        builders.make_df(
            spark, "key STRING, value STRING", [("a", "old"), ("b", "old")]
        )
    )
    return table


def upsert(table, commit_id, *rows):
    table.upsert(
        builders.make_df(
            table.changes.spark, f"{VERSIONED_SCHEMA}, deleted BOOLEAN", rows
        ),
        commit_id,
    )


def values(df):
    return dict(collect_sorted_rows(df.select("key", "value")))


def test_append_is_idempotent_per_commit_id(spark, tmp_path):
    log = CommitLog(spark, f"{tmp_path}/a, b/", "id BIGINT")
    assert collect_sorted_rows(log.read()) == []
    log.append(spark.range(2), 9)
    log.append(spark.range(50), 9)
    log.append(spark.range(7, 8))
    assert log.commits() == [9, 10]
    assert collect_sorted_rows(log.read()) == [(0,), (1,), (7,)]
    assert collect_sorted_rows(log.read_latest()) == [(7,)]


def test_writers_sharing_a_log_commit_each_batch_exactly_once(spark, tmp_path):
    writer_a, writer_b, restarted_writer = (
        CommitLog(spark, str(tmp_path), "id BIGINT") for _ in range(3)
    )
    writer_a.send(spark.range(0, 1), Batch("a", 0))
    writer_b.send(spark.range(1, 2), Batch("b", 0))
    writer_a.send(spark.range(2, 3), Batch("a", 1))
    for writer in (writer_a, writer_b, restarted_writer):
        writer.send(spark.range(2, 3), Batch("a", 1))
        writer.send(spark.range(1, 2), Batch("b", 0))
    assert collect_sorted_rows(writer_a.read()) == [(0,), (1,), (2,)]


def test_writer_retries_with_next_commit_id_on_conflict(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        CommitLog(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )

    def rename_after_competing_commit(folder, child, target):
        monkeypatch.undo()
        fast_writer.append(spark.range(1))
        folder.rename(child, target)

    monkeypatch.setattr(Folder, "rename", rename_after_competing_commit)
    slow_writer.append(spark.range(1, 2))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 0), (1, 1)]


def test_failed_commit_exposes_no_partial_data(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "id BIGINT")
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("cut short"))
    )
    with pytest.raises(PySparkException, match="cut short"):
        log.append(spark.range(100).withColumn("id", failing_col), 0)
    assert log.commits() == []
    log.append(spark.range(1), 0)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 0)]


def test_daily_table_overwrites_only_written_partitions(spark, tmp_path):
    def make_daily_df(*rows):
        return builders.make_df(spark, "day STRING, n INT", rows).withColumn(
            "day", to_date("day")
        )

    daily_table = DailyTable(spark, str(tmp_path), "day DATE, n INT")
    daily_table.replace_days(
        make_daily_df(
            ("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-02", 3), (None, 4)
        )
    )
    daily_table.replace_days(make_daily_df(("2024-03-02", 5), ("2024-03-03", 6)))
    assert collect_sorted_rows(daily_table.read().select("n")) == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_commit(table):
    upsert(table, 0, ("a", 2, "two"), ("a", 1, "one"), (None, 1, "first"))
    upsert(table, 1, ("a", 1, "stale"), (None, 1, "second"))
    assert values(table.read()) == {"a": "two", "b": "old", None: "second"}
    assert table.read().count() == 3


def test_lookup_returns_state_before_given_commit(spark, table):
    upsert(table, 0, ("a", 1, "one"), (None, 1, "null"))
    upsert(table, 1, ("a", 2, "two"))
    table.compact()
    keys_df = builders.make_df(spark, "key STRING", [("a",), ("a",), (None,), ("z",)])
    assert values(table.lookup(keys_df, before=0)) == {"a": "old"}
    assert values(table.lookup(keys_df, before=1)) == {"a": "one", None: "null"}
    assert values(table.lookup(keys_df, before=2)) == {"a": "two", None: "null"}


def test_compaction_preserves_tombstones(table):
    upsert(table, 0, ("a", 5, None, True))
    table.compact()
    upsert(table, 1, ("a", 4, "retried"))
    assert values(table.read()) == {"b": "old"}


def test_table_auto_compacts_and_lists_superseded_paths(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], compact_after=2)
    for commit_id in (0, 2, 4, 6, 8):
        upsert(table, commit_id, (f"k{commit_id % 4}", None, f"v{commit_id}"))
    assert table.snapshots.commits() == [2, 6]
    assert values(table.read()) == {"k0": "v8", "k2": "v6"}
    assert table.superseded() == [table.changes.path_of(0), table.changes.path_of(2)]


@pytest.mark.parametrize("days", [3, 30])
def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path, days):
    rows = [
        (builders.format_timestamp(builders.at(days=day)), "AB-123")
        for day in range(days)
    ]
    table = ViolationTable(spark, str(tmp_path))
    table.load(
        builders.make_df(spark, "stored_violations", [*rows, ("noon", "AB-123")])
    )
    batch_df = builders.make_df(
        spark, "stored_violations", [(*rows[1], "new"), ("noon", "AB-123")]
    )

    matched_df = table.lookup(batch_df.select(*VIOLATION_KEY))
    assert len(matched_df.inputFiles()) == matched_df.count() == 2
    table.upsert(batch_df, 0)
    pushed_filters = get_physical_plan(
        table.lookup(batch_df.select(*VIOLATION_KEY))
    ).split("PushedFilters")[-1]
    assert "day,2024-03-05" in pushed_filters
    # Unchanged day partitions form the first branch of the plan: a scan with no shuffle or sort.
    unchanged_branch = get_physical_plan(table.read()).split("Scan parquet")[0]
    assert "Union" in unchanged_branch and not re.search(
        "Exchange|Sort|Window|Join", unchanged_branch
    )
    table.compact()
    assert len(list(tmp_path.glob("snapshots/commit=0/day=*"))) == 2
    assert [row.longitude for row in table.read().collect()].count(None) == days


def test_large_tables_are_read_without_shuffle(spark, large_tables):
    assert "Exchange" not in get_physical_plan(
        read_table(spark, large_tables, "reading_messages")
    )


def test_very_wide_csv_line_returns_first_six_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(2 * ['P,1,2,"a,b",N,80' + ',"x"' * 300_000])
    )
    assert collect_sorted_rows(read_sightings(spark, str(tmp_path))) == [
        ("P", "1", "2", "a,b", "N", "80")
    ]


def test_sighting_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'speed,b\r\nP1,1,2,"Alton, ""Old""",N\\,80,more\r\n\r\n P2,""\r\n'
    )
    assert collect_sorted_rows(read_sightings(spark, str(tmp_path))) == [
        (" P2", None, None, None, None, None),
        ("P1", "1", "2", 'Alton, "Old"', "N\\", "80"),
    ]


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(["", *map(str, range(1, 500))]))
    (tmp_path / "short.csv").write_text("\n1\n")
    with builders.settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_sighting_lines(spark, str(tmp_path)).collect()
    assert len({(line.file_id, line.seen_at) for line in lines}) == 502
    assert all(line.line_no == int(line.line_text or 0) for line in lines)


def test_read_registry_returns_only_latest_published_version(spark, tmp_path):
    for first_name in ("Former", "Current"):
        publish(
            builders.make_df(spark, REGISTRY_SCHEMA, [(first_name,)]), str(tmp_path)
        )
    registry_df = read_registry(spark, "parquet", {"path": str(tmp_path)})
    assert collect_sorted_rows(registry_df) == [("Current", None, None, None)]


def test_plate_lookup_uses_jdbc_predicate_pushdown(spark):
    # An in-memory Derby database inside this test's JVM stands in for the warehouse.
    jdbc_options = {
        "url": "jdbc:derby:memory:registry;create=true",
        "dbtable": "owners",
    }
    drivers = [
        ("Sam", "Rivera", "ZIP'N", "2025550101"),
        ("Kim", "Lee", "AB-123", "2025550102"),
    ]
    writer = (
        builders.make_df(spark, REGISTRY_SCHEMA, drivers)
        .write.format("jdbc")
        .options(**jdbc_options)
    )
    writer.option(
        "createTableColumnTypes", REGISTRY_SCHEMA.replace("STRING", "VARCHAR(40)")
    ).save()

    registry.register_drivers(read_registry(spark, "jdbc", jdbc_options))
    matched_df = registry.lookup_drivers(spark, ["ZIP'N", "x' OR '1'='1"])
    assert collect_sorted_rows(matched_df) == drivers[:1]
    assert "PushedFilters: [*In(licenseplate" in get_physical_plan(matched_df)
    assert spark.sql("SELECT * FROM driver_data").count() == 2


def test_broker_records_conform_to_message_schema_with_unique_ids(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    records = [
        (b"cam", b"{}", "in", partition, offset, builders.START)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    messages_df = Channel.from_topic("broker", "in").conform(
        builders.make_df(spark, schema, records)
    )
    assert messages_df.dtypes == builders.make_df(spark, MESSAGE_SCHEMA, []).dtypes
    assert messages_df.select("message_id").distinct().count() == 4
    assert {row[1:3] for row in collect_sorted_rows(messages_df)} == {
        ("in-0", "cam"),
        ("in-1", "cam"),
    }


def test_sink_maps_columns_to_connector_names(spark, tmp_path):
    # When specified by class name, Parquet is treated as a connector and can stand in for a broker's.
    connector = "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
    channel = Channel(
        connector, {"path": str(tmp_path)}, Channel.to_topic("broker", "out").columns
    )
    channel.sink(spark).send(
        builders.make_df(spark, MESSAGE_SCHEMA, [(1, "s", "k", None, b"v")])
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("key", "value")
    ) == [("k", b"v")]


def test_replay_emits_all_rows_in_time_ordered_batches(spark, tmp_path):
    rows = [(n, builders.at(seconds=n)) for n in (7, 0, 11, 3, 4, 8)]
    batches = []
    for stream_df in Replay.evenly(
        builders.make_df(spark, "n INT, at TIMESTAMP", rows), "at", slices=3
    ):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append({row.n for row in batch_df.collect()})
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path)
        ).awaitTermination()
    assert batches == [{0, 3}, {4, 7}, {8, 11}]


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    def make_scratch_dir():
        return Path(urlparse(scratch.create_scratch_dir(spark, "test")).path)

    outer_dir = make_scratch_dir()
    with scratch.scratch_scope():
        scoped_dir = make_scratch_dir()
        assert scoped_dir.exists()
    assert (
        outer_dir.exists() and make_scratch_dir().exists() and not scoped_dir.exists()
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {partitions_key: "77", "milepost.test": "on"}):
        assert spark.conf.get(partitions_key) != "77"
        assert spark.conf.get("milepost.test") == "on"
    assert spark.conf.get("milepost.test", None) is None
