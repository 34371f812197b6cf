"""Tests that evaluate models on held-out data. Handwritten rows are synthetic."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from milepost.models import speed_effects, zones
from milepost.plans import monitoring
from milepost.records.readings import parse_readings
from milepost.sources.tables import read_table
from milepost.streaming.anomalies import AnomalyScores
from tests import builders
from tests.builders import InputStream, at, message
from tests.comparison import collect_sorted_rows, select


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_speed_model_predicts_mean_for_unseen_plates_and_devices(spark):
    schema = "licenseplate STRING, client_id STRING, clocked_at TIMESTAMP, speed INT"
    train_rows = [("slow", "cam", at(), 60), ("fast", "cam", at(), 100)]
    model = speed_effects.SpeedModel.fit(builders.make_df(spark, schema, train_rows))
    test_df = builders.make_df(
        spark, schema, [*train_rows, ("new", "new", at(hours=5))]
    )
    predictions = dict(
        collect_sorted_rows(
            model.predict(test_df).select("licenseplate", "expected_speed")
        )
    )
    assert (
        60 < predictions["slow"] < predictions["new"] == 80 < predictions["fast"] < 100
    )


def test_extreme_outliers_do_not_reduce_zone_count(spark):
    longitudes = [f"{1 + 3.0**-power:.12f}" for power in range(-4, 10)]
    violations_df = builders.make_df(
        spark, "stored_violations", [("t", "p", x, "1") for x in longitudes]
    )
    learned_zones = zones.learn_zones(violations_df).collect()
    assert len(learned_zones) == 12 and sum(
        zone.violations for zone in learned_zones
    ) == len(longitudes)


def make_sighting_message(message_id, plate, longitude, seconds, **fields):
    timestamp = builders.format_timestamp(at(seconds=seconds))
    fields = {
        "licensePlate": plate,
        "longitude": longitude,
        "iottimestamp": timestamp,
        **fields,
    }
    return message(message_id, device=f"cam{longitude}", **fields)


def convoy(trips):
    """Build sighting messages for synthetic vehicles passing three devices at 60 mph.

    Each trip has one (schedule offset in seconds, observed plate) pair per device. Forty baseline
    trips are added so that the model can learn the route.
    """
    rng = random.Random(0)
    plates = [f"{rng.getrandbits(40):X}" for _ in range(40)]
    baseline_trips = [[(5000 + 60 * i, plate)] * 3 for i, plate in enumerate(plates)]
    return [
        make_sighting_message(
            3 * i + device_index,
            plate,
            f"-71.{device_index}",
            1000 + 306.9 * device_index + offset,
            speed=60,
        )
        for i, trip in enumerate([*trips, *baseline_trips])
        for device_index, (offset, plate) in enumerate(trip)
        if plate
    ]


def test_detects_incidents_against_learned_traffic_baseline(spark, tmp_path):
    rng = random.Random(6)
    incidents = {
        "closure": lambda speeds: [],
        "surge": lambda speeds: speeds * 4,
        "slowdown": lambda speeds: [speed - 40 for speed in speeds],
        "reads_high": lambda speeds: [speed + 25 for speed in speeds],
        "stuck": lambda speeds: [70] * len(speeds),
        "normal": lambda speeds: speeds,
    }
    incident_hour = 4 * 24 + 12

    def generate_traffic(hours):
        for hour in hours:
            for device, apply_incident in incidents.items():
                volume = (
                    rng.randint(25, 35) if 6 <= hour % 24 < 22 else rng.randint(0, 3)
                )
                speeds = [int(rng.gauss(70, 6)) for _ in range(volume)]
                for speed in (
                    apply_incident(speeds) if hour == incident_hour else speeds
                ):
                    yield message(
                        hour, at(hours=hour + rng.random()), device, speed=str(speed)
                    )

    source = InputStream(spark, tmp_path)
    live_job, replay_job = (
        AnomalyScores(spark, str(tmp_path / name)) for name in ("live", "late")
    )
    messages = list(generate_traffic(range(incident_hour + 2)))
    # Every seventh message comes from a shard that lags behind by up to four days.
    on_time_messages = [msg for i, msg in enumerate(messages) if i % 7]
    for batch in (on_time_messages[:5000], on_time_messages[5000:], messages[::7]):
        live_job.catch_up(source.add(*batch))
    replay_job.catch_up(source.stream)

    findings_df = (
        live_job.scores()
        .dropna(subset="finding")
        .select("client_id", "finding", "hour_start")
    )
    incident_start = at(hours=incident_hour).replace(tzinfo=None)
    assert collect_sorted_rows(findings_df) == [
        (name, name, incident_start) for name in sorted(incidents) if name != "normal"
    ]
    assert collect_sorted_rows(live_job.scores()) == collect_sorted_rows(
        replay_job.scores()
    )


def test_inactive_device_is_retired_and_late_data_revises_retirement(spark, tmp_path):
    def make_job(name):
        return AnomalyScores(spark, str(tmp_path / name), memory=timedelta(days=2))

    def get_retirement_days():
        retired_df = make_job("live").scores().where("finding = 'retired'")
        return sorted(
            hour.day for (hour,) in collect_sorted_rows(retired_df.select("hour_start"))
        )

    source = InputStream(spark, tmp_path)
    make_job("live").catch_up(
        source.add(*[message(day, at(days=day)) for day in (0, 1, 4, 9, 10)])
    )
    assert get_retirement_days() == [7, 10]
    make_job("live").catch_up(source.add(message(5, at(days=5))))
    assert get_retirement_days() == [7, 11]
    make_job("live").catch_up(source.add(message(11, at(days=11))))
    make_job("late").catch_up(source.stream)
    assert collect_sorted_rows(make_job("live").scores()) == collect_sorted_rows(
        make_job("late").scores()
    )


def test_hourly_scores_cover_all_messages(spark, sample_tables):
    scores = monitoring.stream_anomaly_scores(spark, sample_tables).toPandas()
    assert (
        scores.messages.sum()
        == read_table(spark, sample_tables, "reading_messages").count()
    )
    assert set(scores.hour_start[scores.provisional]) == {scores.hour_start.max()}
    assert scores.score.isna().sum() == scores.client_id.nunique()
    assert scores.finding.notna().mean() < 0.02
