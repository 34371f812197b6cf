"""Tests for the output files and rerun behaviour of batch jobs. All rows are synthetic."""

import json

import pytest

from milepost.jobs import archive_upkeep, preparation, registry_upkeep
from milepost.schemas import MESSAGE_SCHEMA
from milepost.sources.commit_log import CommitLog
from milepost.sources.tables import read_table
from milepost.streaming.alerting import ViolationRecorder
from tests import builders
from tests.comparison import collect_sorted_rows


@pytest.fixture
def table(spark, awkward):
    return lambda name: read_table(spark, awkward, name)


def test_export_master_writes_header_in_every_file_and_overwrites_on_rerun(
    spark, table, tmp_path
):
    preparation.export_master(table("master_records").repartition(3), str(tmp_path))
    second_export = preparation.export_master(
        table("master_records").limit(2), str(tmp_path)
    )
    csv_df = spark.read.csv(
        second_export.paths, header=True, multiLine=True, escape='"', lineSep="\n"
    )
    assert second_export.rows.count() == csv_df.count() == 2
    headers = [path.read_text().split("\n")[0] for path in tmp_path.glob("*/*.csv")]
    assert headers == 4 * [
        "first_name,last_name,licensePlate,email,address,phoneNumber,"
        "longitude,latitude,city,state,speed"
    ]


def test_split_writes_sighting_columns_in_order_expected_by_devices(table, tmp_path):
    preparation.split_master(table("master_records"), str(tmp_path))
    (path,) = tmp_path.glob("sightings/*/*.csv")
    assert path.read_text().startswith(
        "licensePlate,longitude,latitude,city,state,speed\n"
    )


def test_publish_delivers_valid_sightings_and_quarantines_invalid_lines(
    spark, tmp_path
):
    texts = ["header", "AB-123,1,2,Alton,North,90", "too,short", None]
    rows = [(1, n, builders.START, text) for n, text in enumerate(texts)]
    lines_df = builders.make_df(
        spark, "sighting_lines", [*rows, (1, 4, None, texts[1])]
    )
    message_log = CommitLog(spark, str(tmp_path / "messages"), MESSAGE_SCHEMA)
    preparation.publish_sightings(lines_df, message_log, str(tmp_path / "quarantine"))
    job = ViolationRecorder(spark, str(tmp_path / "job"))
    job.catch_up(message_log.read_stream())
    assert collect_sorted_rows(job.table.violations()) == [
        ("2024-03-04 00:00:00", "AB-123", "1", "2", "Alton", "North", 90)
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_no", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "too_few_fields"),
        (3, "no_text"),
        (4, "no_time"),
    ]


def test_backfill_overwrites_only_days_present_in_input(spark, table, tmp_path):
    def backfill(speed_by_day):
        lines = [
            (day, 1, builders.at(days=day), f"P,,,,,{speed}")
            for day, speed in speed_by_day.items()
        ]
        lines_df = builders.make_df(spark, "sighting_lines", lines)
        output = preparation.backfill_violations(
            lines_df, table("driver_registry"), str(tmp_path)
        )
        rows = collect_sorted_rows(output.rows.select("file_id", "speed"))
        assert (
            collect_sorted_rows(
                spark.read.parquet(*output.paths).select("file_id", "speed")
            )
            == rows
        )
        return dict(rows)

    assert backfill({0: 80, 1: 81, 2: 82}) == {0: 80, 1: 81, 2: 82}
    assert backfill({1: "99" + "," * 300_000, 2: 60}) == {0: 80, 1: 99}


def test_merge_registry_is_idempotent(table, tmp_path):
    changes_df = table("registry_changes")
    merged_df = registry_upkeep.merge_registry(
        table("driver_registry"), changes_df, str(tmp_path)
    )
    assert collect_sorted_rows(
        registry_upkeep.merge_registry(merged_df, changes_df, str(tmp_path))
    ) == collect_sorted_rows(merged_df)


def test_purge_removes_rows_from_all_output_files_and_is_idempotent(
    spark, table, tmp_path
):
    changes_df = builders.make_df(
        spark, "registry_changes", [(1, builders.START, "delete", "NOPLATE")]
    )
    stored_df = table("stored_violations")
    first_path = str(tmp_path / "first")
    purged_df = registry_upkeep.purge_deregistered(stored_df, changes_df, first_path)
    on_disk_df = spark.read.parquet(first_path, recursiveFileLookup=True)
    assert collect_sorted_rows(on_disk_df) == collect_sorted_rows(
        stored_df.where("licenseplate <> 'NOPLATE'")
    )
    rerun_df = registry_upkeep.purge_deregistered(
        purged_df, changes_df, str(tmp_path / "second")
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(purged_df)
    assert collect_sorted_rows(
        registry_upkeep.purge_deregistered(stored_df, changes_df, first_path)
    ) == collect_sorted_rows(purged_df)
    with pytest.raises(FileExistsError, match="other rows"):
        registry_upkeep.purge_deregistered(stored_df, changes_df.limit(0), first_path)


def test_recovered_records_are_valid_json_lines(table, tmp_path):
    fragments_df = archive_upkeep.recover_archive(
        table("archive_objects"), str(tmp_path)
    )
    files = tmp_path.glob("records/*/*.json")
    lines = [line for path in files for line in path.read_bytes().splitlines()]
    assert len(lines) == fragments_df.where("status = 'ok'").count() > 0
    assert all(
        list(json.loads(line))[2:] == list(builders.make_reading()) for line in lines
    )


def test_compaction_writes_one_file_per_small_partition_and_is_idempotent(
    spark, table, tmp_path
):
    first_run_rows = collect_sorted_rows(
        archive_upkeep.compact_archive(table("archive_objects"), str(tmp_path)).rows
    )
    assert len(list(tmp_path.glob("*/day=*/*.parquet"))) == len(
        {row[-1] for row in first_run_rows}
    )
    second_run = archive_upkeep.compact_archive(table("archive_objects"), str(tmp_path))
    assert collect_sorted_rows(second_run.rows) == first_run_rows
    assert spark.read.parquet(*second_run.paths).count() == len(first_run_rows)


def test_reconciliation_writes_one_row_per_counted_mismatch(spark, table, tmp_path):
    daily_counts_df = archive_upkeep.reconcile_archive(
        table("archive_objects"), table("stored_violations"), str(tmp_path)
    )
    mismatch_counts_df = spark.read.parquet(str(tmp_path)).groupBy("outcome").count()
    totals = dict(
        zip(
            archive_upkeep.RECONCILIATION_OUTCOMES,
            daily_counts_df.groupBy().sum().first(),
        )
    )
    assert totals.pop("equal") > 0
    assert dict(collect_sorted_rows(mismatch_counts_df)) == totals
