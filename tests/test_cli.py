"""End-to-end tests that chain CLI commands as an operator would. All input is synthetic."""

import json
from pathlib import Path

import pytest

from milepost.cli import main
from milepost.plans import find_plans
from milepost.records.master import synthesize_master
from milepost.scratch import create_scratch_dir
from tests import builders
from tests.builders import InputStream, message


def test_speeding_messages_produce_sms_notifications(spark, tmp_path, capsys):
    builders.write_tables(
        tmp_path, driver_registry=[("Sam", "Rivera", "AB-123", "2025550101")]
    )
    source = InputStream(spark, tmp_path)
    job_name = Path(create_scratch_dir(spark, "patrol")).name
    alerts_command = (
        f"alerts {job_name} {source.folder} {tmp_path}/table --alerts {tmp_path}/alerts "
        f"--registry {tmp_path}/driver_registry.parquet --preview 5 --once"
    )
    source.add(message(1, speed="111"))
    main(alerts_command.split())
    source.add(message(2, speed="99"))
    main(alerts_command.split())
    assert "Rivera" in capsys.readouterr().out

    sender = "milepost.records.alerts:dry_run_sender"
    main(f"notify {tmp_path}/alerts {tmp_path}/sms --sender {sender} --once".split())
    (sms,) = spark.read.parquet(f"{tmp_path}/sms/outbox").collect()
    assert sms.status == "sent" and "Clocked speed 99" in sms.message

    main(["compact", f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/table/snapshots").count() == 1


def test_changes_are_archived(spark, tmp_path):
    source = InputStream(spark, tmp_path, "change_envelopes")
    source.add(builders.make_envelope(1, builders.change_record("INSERT", 1)))
    main(["archive", str(source.folder), f"{tmp_path}/out", "--once"])
    assert spark.read.json(f"{tmp_path}/out/archive").first().speed == 88


def test_rerunning_split_does_not_duplicate_alerts_for_synthetic_drivers(
    spark, tmp_path, capsys
):
    job_name = Path(create_scratch_dir(spark, "load-test")).name
    for command in (
        "synthesize 60 {0}/master --seed 3",
        "split {0}/master {0}",
        "split {0}/master {0}",
        "publish {0}/sightings {0}/messages --quarantine {0}/refused",
        "alerts {1} {0}/messages {0}/table --alerts {0}/alerts --registry {0}/registry "
        "--start earliest --once",
    ):
        main(command.format(tmp_path, job_name).split())
    speeders_df = synthesize_master(spark, 60, seed=3).where("speed > 75")
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == speeders_df.count() > 0
    assert spark.read.parquet(f"{tmp_path}/messages").count() == 60
    reported_path = capsys.readouterr().out.splitlines()[-1]
    main(["locate", f"{tmp_path}/sightings"])
    assert capsys.readouterr().out.splitlines() == [reported_path]
    assert spark.read.csv(reported_path, header=True).count() == 60


def test_alerts_job_supports_custom_source_and_sink_formats(spark, tmp_path):
    builders.write_tables(
        tmp_path, driver_registry=[("Sam", "Rivera", "AB-123", "2025550101")]
    )
    source = InputStream(spark, tmp_path)
    source.add(message(1))
    (tmp_path / "names.json").write_text(
        json.dumps({"payload": "data", "value": "alert"})
    )
    job_name = Path(create_scratch_dir(spark, "formats")).name
    for command in (
        "relay {1}/relay {2} {0}/json --sink-format json --sink-columns {0}/names.json --once",
        "alerts {1}/alerts {0}/json {0}/table --registry {0}/driver_registry.parquet --once "
        "--stream-format json --stream-columns {0}/names.json --start earliest "
        "--alerts {0}/alerts --alerts-format orc --alerts-columns {0}/names.json",
    ):
        main(command.format(tmp_path, job_name, source.folder).split())
    (alert_row,) = spark.read.orc(f"{tmp_path}/alerts").collect()
    assert json.loads(alert_row.alert) == builders.alert()


def test_missing_master_directory_does_not_overwrite_registry(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="typo"):
        main(["split", f"{tmp_path}/typo", str(tmp_path)])
    assert not list(tmp_path.iterdir())


def test_plans_are_listed_and_run(spark, awkward, tmp_path, capsys):
    main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == sorted(find_plans())
    main(["run", "envelope_counts", awkward, "--output", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").columns == [
        "feed",
        "envelope_id",
        "n_records",
    ]


def test_keep_option_retains_plan_output_and_rejects_existing_path(
    spark, awkward, tmp_path
):
    command = ["run", "archive_recover", awkward, "--keep", f"{tmp_path}/kept"]
    main(command)
    assert spark.read.parquet(f"{tmp_path}/kept/recovered/quarantine").count() > 0
    with pytest.raises(FileExistsError):
        main(command)
