"""Unit tests for each record type. All data is synthetic, and some is deliberately corrupt."""

from collections import Counter

from pyspark.sql.functions import lit

from milepost.records import (
    alerts,
    archive,
    changes,
    envelopes,
    master,
    readings,
    sightings,
)
from milepost.schemas import READING_FIELDS
from tests import builders
from tests.comparison import collect_sorted_rows


def make_messages_df(spark, *payloads):
    rows = [
        (n, "shard", "cam", builders.START, payload)
        for n, payload in enumerate(payloads)
    ]
    return builders.make_df(spark, "reading_messages", rows)


def test_unquoted_numbers_preserve_original_text(spark):
    messages_df = make_messages_df(
        spark,
        b'{"speed": 1e2}',
        b'{"speed" :76.20 , "selftest": {"speed": 1.5}}',
        b'{"note": "\\"speed\\": 9.5,", "speed":-0}',
        b'{"speed": 01.5}',
    )
    result_df = readings.parse_speed_readings(messages_df).select(
        "message_id", "raw_speed", "speed"
    )
    assert collect_sorted_rows(result_df) == [
        (0, "1e2", None),
        (1, "76.20", 76),
        (2, "-0", 0),
        (3, None, None),
    ]


def test_nested_values_are_parsed_without_adding_quotes(spark):
    payload = b'{"longitude":{"longitude":-104.5,"latitude":38.5},"city":"[a] 1.50","speed":80.50}'
    parsed_df = readings.parse_raw_readings(make_messages_df(spark, payload))
    result_df = parsed_df.select("longitude", "city", "speed")
    assert collect_sorted_rows(result_df) == [
        ('{"longitude":-104.5,"latitude":38.5}', "[a] 1.50", "80.50")
    ]


def test_violation_plates_preserve_duplicates_and_nulls(spark):
    rows = [
        builders.message(n, licensePlate=plate)
        for n, plate in enumerate(["A", "A", None])
    ]
    violations_df = readings.find_violations(
        builders.make_df(spark, "reading_messages", rows)
    )
    assert collect_sorted_rows(readings.select_violation_plates(violations_df)) == [
        ("A",),
        ("A",),
        (None,),
    ]


def test_message_ids_are_unique_when_file_ids_differ_only_in_high_bits(spark):
    file_ids = [1 << bit for bit in range(33, 63)]
    lines = [
        (file_id, line_no, builders.START, ",,,,,")
        for file_id in file_ids
        for line_no in (1, 2**31 - 1)
    ]
    messages_df = sightings.with_message(
        builders.make_df(spark, "sighting_lines", lines)
    )
    assert messages_df.select("message_id").distinct().count() == len(lines)


def test_payload_truncated_at_any_offset_parses_to_all_nulls(spark):
    payload = builders.message(0, extra={"a": [1, {"b": 2}]})[-1]
    messages_df = make_messages_df(
        spark, *[payload[:end] for end in range(len(payload))]
    )
    parsed_df = readings.parse_raw_readings(messages_df).select(
        "readable", *READING_FIELDS
    )
    assert set(collect_sorted_rows(parsed_df)) == {(False, *[None] * 7)}


def test_payload_with_malformed_value_parses_to_all_nulls(spark):
    malformed_payloads = [
        b'{"speed": "99", "city": "a\\x"}',
        b'{"speed": "99", "city": "a\nb", "state": "c"}',
    ]
    parsed_df = readings.parse_raw_readings(
        make_messages_df(
            spark, *malformed_payloads, b'{"speed":"99","city":"\\q,"x":1}'
        )
    )
    assert set(collect_sorted_rows(parsed_df.select("readable", *READING_FIELDS))) == {
        (False, *[None] * 7)
    }


def test_large_payload_is_fully_parsed(spark):
    payload = b'{"photo": "' + b"a:1" * 100_000 + b'", "speed": 99.5}'
    assert (
        readings.find_violations(make_messages_df(spark, payload)).first().speed == 99
    )


def test_malformed_record_does_not_affect_rest_of_envelope(spark):
    valid_record = builders.alert_record(builders.alert())
    envelope = builders.make_envelope(
        1, 7, {"kinesis": "text"}, valid_record, [valid_record]
    )
    decoded_df = alerts.decode_envelopes(
        builders.make_df(spark, "alert_envelopes", [envelope])
    )
    assert collect_sorted_rows(decoded_df.where(envelopes.is_ok()).select("pos")) == [
        (2,)
    ]
    assert collect_sorted_rows(envelopes.build_envelope_report(decoded_df)) == [
        (1, 4, 3)
    ]


def test_notification_has_expected_endpoint_and_message(spark):
    envelope = builders.make_envelope(1, builders.alert_record(builders.alert()))
    valid_df = alerts.get_valid_alerts(
        builders.make_df(spark, "alert_envelopes", [envelope])
    )
    notification = alerts.build_notifications(valid_df).first()
    assert notification.endpoint == "+12025550101"
    assert notification.message == (
        "To Sam Rivera, \n Your vehicle with licenseplate AB-123 was clocked with speed above the "
        "permissible limit at Northfield,Ohio\n Clocked speed 88 \n"
        " Geo location -71.500000, 42.250000 \n Time 2024-03-04 10:00:00.120000."
    )


def test_change_envelope_round_trip_preserves_values_and_stream_order(spark):
    messages = [
        builders.message(50, builders.at(seconds=1), city='Río "Alto"\\'),
        builders.message(-3, builders.at(seconds=2), speed="90"),
        builders.message(7, builders.at(seconds=2), speed="91"),
    ]
    violations_df = readings.find_violations(
        builders.make_df(spark, "reading_messages", messages)
    )
    feed_df = changes.with_envelope(
        violations_df.withColumn("event_name", lit(changes.INSERT))
    )
    decoded_df = changes.to_replica_operations(changes.decode_envelopes(feed_df))
    assert collect_sorted_rows(
        decoded_df.select(*READING_FIELDS)
    ) == collect_sorted_rows(violations_df.select(*READING_FIELDS))
    assert [row.envelope_id for row in decoded_df.orderBy("sequence").collect()] == [
        50,
        -3,
        7,
    ]


def test_corrupt_archive_fragment_does_not_affect_adjacent_records(spark):
    valid_record = builders.make_legacy_archive_record(city='Old "Town" \\')
    truncated_record = valid_record[:-30]
    objects_df = builders.make_df(
        spark,
        "archive_objects",
        [(1, builders.START, f"}}{valid_record}\n{truncated_record}{valid_record}")],
    )
    assert collect_sorted_rows(
        archive.parse_archive_fragments(objects_df).select(
            "pos", "city", "damaged_text"
        )
    ) == [
        (0, None, "}"),
        (1, 'Old "Town" \\', None),
        (2, None, truncated_record),
        (3, 'Old "Town" \\', None),
    ]


def test_line_limit_of_zero_returns_all_data_lines(spark):
    lines_df = builders.make_df(
        spark, "sighting_lines", [(1, n) for n in (0, 3, 70_000, 2_000_000)]
    )
    result_df = sightings.limit_lines_per_file(lines_df, count=0).select(
        "row_no", "line_no"
    )
    assert collect_sorted_rows(result_df) == [(1, 3), (2, 70_000), (3, 2_000_000)]


def test_synthetic_master_has_complete_rows_and_uniform_speeds(spark):
    people = master.synthesize_master(spark, 10_200).collect()
    assert [person.row_no for person in people] == list(range(1, 10_201))
    assert len({person.licenseplate for person in people}) == len(people)
    for person in people:
        assert None not in tuple(person) and "" not in tuple(person)
        assert person.email.count("@") == person.address.count("\n") == 1
        assert abs(person.longitude) <= 180 and abs(person.latitude) <= 90
    speed_counts = Counter(person.speed for person in people)
    assert sorted(speed_counts) == list(range(60, 111))
    assert all(140 <= count <= 260 for count in speed_counts.values())


def test_synthetic_master_depends_on_seed_not_partitioning(spark):
    def generate_first_rows(size, seed):
        return collect_sorted_rows(
            master.synthesize_master(spark, size, seed).where("row_no <= 40")
        )

    assert generate_first_rows(40, seed=1) == generate_first_rows(1000, seed=1)
    assert not set(generate_first_rows(40, seed=1)) & set(
        generate_first_rows(40, seed=2)
    )
