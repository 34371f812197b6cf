"""Small edge-case input tables. All data is synthetic, and much of it is deliberately malformed.

Values are sampled from small pools to produce duplicate keys, tied timestamps, and time gaps that
fall on or within a microsecond of every threshold that a job uses.
"""

import base64
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests import builders

PLATES = [
    *["NOPLATE"] * 8,
    *[
        "AB-123",
        "ab-123",
        "AB-123 ",
        "AB-128",
        "AB-1234",
        "B-123",
        "AAAA",
        "AAAAA",
        "ZIP'N",
    ],
    *["CD-777", "CD-777", "EF-1", "", "ÄB-123", "ＡB", "\U0001f697"],
]
NAMES = [
    "Ann",
    "Ann",
    "ann",
    "Zoë",
    "",
    " O'Neil ",
    'Al "Ace"',
    "100%s",
    "Ａ",
    "\U0001f600",
    None,
]
PHONES = [
    *["2025550101", "2025550102", "2025550103", "(202) 555-0104", "1-202-555-0105x12"],
    *[
        "001-202-555-0106",
        "+12025550107",
        "1025550108",
        "0000000000",
        "n/a",
        "",
        "2025550109\n",
    ],
    *["٢٠٢٥٥٥٠١٠١", None],
]
CITIES = [
    "Alton",
    "Alton",
    "Alton",
    "Río",
    'Old "Town"',
    "A,B\\",
    "two\nlines",
    "",
    None,
]
STATES = ["North", "North", "North", "South", "", None]
SPEEDS = [
    *["80"] * 12,
    *[
        "75",
        "76",
        "60",
        "110",
        "75.9",
        "76.2",
        " 90 ",
        "+95",
        "-80",
        ".5",
        "200",
        "201",
        "0",
        91,
    ],
    *["1e2", "80mph", "2147483647", "2147483648", "-2147483648", "", None, True],
]
COORDINATES = [
    *[
        ("-104.41", "38.1"),
        ("-104.411", "38.1"),
        ("-104.4", "38.11"),
        ("-104.0", "38.1"),
    ]
    * 3,
    *[
        ("-103.6", "38.2"),
        ("-100", "40"),
        ("0", "0.0"),
        ("-0.001", "0"),
        ("0.001", "-0.001"),
    ],
    *[
        ("180", "-90"),
        ("180.000000000000001", "1"),
        ("38.1", "-104.4"),
        ("NaN", "1"),
        ("1", None),
    ],
]
BAD_TIMESTAMPS = [
    *["2024-03-04T10:00:00", " 2024-03-04 10:00:00", "2024-03-04 10:00:00\n"],
    "2024-02-30 10:00:00",
    *[
        "2024-03-04 24:00:00",
        "2024-03-04 10:00:60",
        "2024-03-04 10:00:00.1234567",
        "1709521587",
    ],
    *[
        "1970-01-01 00:00:00",
        "1969-12-31 23:59:59.9",
        "2024-03-10 02:30:00",
        "1600-02-29 12:00:00",
    ],
    *["2024-03-10 02:30:00.0", "0000-01-01 00:00:00", "9999-01-01 00:00:00.000001", ""],
]
BAD_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"[]",
        b"{}",
        b"7",
        b'"text"',
        b"ping",
        b'{"speed":"99"',
    ],
    *[
        b'[{"speed":"99"}]',
        b'{"speed":"99","city":"\xff\xe2\x82"}',
        b'{"x":{"speed":"99"},"":1.5}',
    ],
    *[
        b'[1,{"LICENSEPLATE":"A","speed":"99MPH"}]',
        b'{"licensePlate":"","Speed":" 80.9 mph"}',
    ],
    b'{"Speed":"99","licenseplate":"AB-123","speed":"77","tags":[1,"a"],"on":false,"off":null}',
]
BAD_BODIES = [
    None,
    "",
    "[]",
    "{}",
    '{"Records":null}',
    '{"records":[]}',
    '{"Records":[{}]',
]
GAPS = [
    *[timedelta(seconds=seconds) for seconds in (0, 0, 0, 1, 2, 5, 5, 5)] * 3,
    *[timedelta(minutes=minutes) for minutes in (5, 5, 10, 10, 15, 30)] * 2,
    *[timedelta(microseconds=1), timedelta(hours=6), timedelta(hours=18)],
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    violations = generator.stored_violations()
    feed_timestamps = list(generator.clock(builders.START, 150))
    return {
        "reading_messages": generator.reading_messages(violations),
        "driver_registry": generator.driver_registry(),
        "registry_changes": generator.registry_changes(),
        "master_records": generator.master_records(),
        "sighting_lines": generator.sighting_lines(),
        "stored_violations": violations,
        "alert_envelopes": generator.envelopes(
            feed_timestamps, lambda: generator.alert_record(violations)
        ),
        "change_envelopes": generator.envelopes(
            feed_timestamps, lambda: generator.change_record(violations)
        ),
        "archive_objects": generator.archive_objects(violations),
    }


class _TableGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def clock(self, timestamp: datetime, count: int):
        for _ in range(count):
            timestamp += self.choice(GAPS)
            yield timestamp

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 10 * count), count)

    def fields(self, event_time: datetime) -> dict:
        longitude, latitude = self.choice(COORDINATES)
        return {
            "iottimestamp": (
                self.choice(BAD_TIMESTAMPS)
                if self.chance(0.1)
                else builders.format_timestamp(event_time)
            ),
            "licensePlate": self.choice(PLATES),
            "longitude": longitude,
            "latitude": latitude,
            "city": self.choice(CITIES),
            "state": self.choice(STATES),
            "speed": self.choice(SPEEDS),
        }

    def fields_about(self, violations: list[tuple]) -> dict:
        """Return fields that match a stored violation's key, and often its other values too."""
        row = dict(zip(builders.make_reading(), self.choice(violations)))
        if self.chance(0.5):
            return {**row, "speed": str(row["speed"])}
        key = {name: row[name] for name in ("iottimestamp", "licensePlate")}
        return {**self.fields(builders.START), **key}

    def stored_violations(self) -> list[tuple]:
        rows_by_key = {}
        for event_time in self.clock(datetime(2024, 1, 21, 23, tzinfo=UTC), 700):
            row = self.fields(event_time + timedelta(weeks=self.choice([0, 0, 1])))
            row["speed"] = self.choice([80, 80, 90, 70, -(2**31), 2**31 - 1, None])
            rows_by_key[row["iottimestamp"], row["licensePlate"]] = tuple(row.values())
        return list(rows_by_key.values())

    def reading_messages(self, violations: list[tuple]) -> list[tuple]:
        rows = []
        burst_times = [builders.at(days=14)] * 60
        arrival_times = [
            *self.clock(builders.START, 1100),
            *burst_times,
            builders.at(days=21),
        ]
        for message_id, arrived_at in zip(self.ids(len(arrival_times)), arrival_times):
            lag = self.choice(GAPS) * self.choice([0, 0, 0, 1, 1, -1, 30])
            fields = (
                self.fields_about(violations[:12])
                if self.chance(0.1)
                else self.fields(arrived_at - lag)
            )
            if self.chance(0.1):
                del fields[self.choice(list(fields))]
            payload = json.dumps(fields, ensure_ascii=self.chance(0.5)).encode()
            if self.chance(0.05):
                payload = self.choice(BAD_PAYLOADS)
            elif rows and self.chance(0.1):
                payload = self.choice(rows)[-1]
            device = self.choice("aaaabbccde") if self.chance(0.99) else "rare"
            rows.append(
                (message_id, f"shard-{message_id % 3}", device, arrived_at, payload)
            )
        rows += self.convoy(first_id=10 * len(rows))
        return self.sample(rows, len(rows))

    def convoy(self, first_id: int) -> list[tuple]:
        """Generate messages for vehicles passing the same devices within seconds of each other."""
        rows = []
        for minute, device in enumerate("abcdeab"):
            for plate in self.sample(PLATES, 16):
                event_time = builders.at(
                    days=2,
                    minutes=minute,
                    seconds=self.choice([0, 4, 5, 5.000001, 9, 14]),
                )
                fields = {
                    "iottimestamp": builders.format_timestamp(event_time),
                    "licensePlate": plate,
                }
                rows.append(
                    builders.message(first_id + len(rows), event_time, device, **fields)
                )
        return rows

    def driver_registry(self) -> list[tuple]:
        plates = [*self.sample(PLATES, len(PLATES) // 2), "NOPLATE", "A B 1 2 9", None]
        rows = [
            (
                self.choice(NAMES),
                self.choice(NAMES),
                self.choice(plates),
                self.choice(PHONES),
            )
            for _ in range(25)
        ]
        chain_ids = self.sample(range(40), 40)
        rows += [
            ("Kim", "Lee", f"CHAIN{chain_ids[n // 2]}", f"9{(n + 1) // 2}")
            for n in range(80)
        ]
        return [*rows, *rows[:5], (None, None, "EF-1", None), ()]

    def registry_changes(self) -> list[tuple]:
        timestamps = [
            *self.clock(datetime(2024, 1, 21, 23, tzinfo=UTC), 40),
            *[builders.at(days=self.choice([3, 9, 14, 14, 20, 40])) for _ in range(40)],
        ]
        operations = ["set", "set", "set", "delete", "delete", "SET", None]
        owners = [
            ("Ann", "Lee", "2025550101"),
            ("Ann", None, "2025550102"),
            (None, None, None),
        ]
        plates = [*self.sample(PLATES, len(PLATES) // 2), None]
        rows = [
            (
                change_id,
                changed_at,
                self.choice(operations),
                self.choice(plates),
                *self.choice(owners),
            )
            for change_id, changed_at in zip(self.ids(len(timestamps)), timestamps)
        ]
        return rows + rows[:10]

    def master_records(self) -> list[tuple]:
        texts = [
            *NAMES,
            *CITIES,
            "a\r\nb",
            "\r",
            '"',
            '""',
            '\\"',
            "#note",
            "\t",
            "first_name",
        ]
        coordinates = [Decimal("0"), Decimal("-0.000001"), Decimal("179.5"), None]
        rows = [
            (
                *self.choices(texts, k=6),
                *self.choices(coordinates, k=2),
                *self.choices(texts, k=2),
                speed,
            )
            for speed in [60, 110, -1, None] * 15
        ]
        return [*rows, rows[0], (), ()]

    def sighting_lines(self) -> list[tuple]:
        csv_fields = [
            "AB-123",
            "NOPLATE",
            "",
            '""',
            '"a,b"',
            '"say ""hi"""',
            " x ",
            "c\\",
            '"d\\"',
            "#é",
        ]
        speeds = ["88", '"99"', " 76.5 ", "75", "fast", ""]
        edge_case_lines = [None, "", "  ", ",,,,,", "a,b,c,d,e,99" + ",more" * 25_000]
        rows = []
        for file_id, n_lines in enumerate([1, 2, 11, 12, 150]):
            line_numbers = self.sample(range(n_lines + 3), n_lines)
            for line_no, timestamp in zip(
                line_numbers, self.clock(builders.START, n_lines)
            ):
                values = [*self.choices(csv_fields, k=5), self.choice(speeds), "extra"]
                text = ",".join(values[: self.choice([2, 5, 6, 6, 6, 7])])
                text = self.choice(edge_case_lines) if self.chance(0.1) else text
                rows.append(
                    (file_id, line_no, timestamp if self.chance(0.9) else None, text)
                )
        return rows

    def envelopes(self, timestamps: list[datetime], record_factory) -> list[tuple]:
        rows = []
        for envelope_id, received_at in zip(self.ids(len(timestamps)), timestamps):
            records = [record_factory() for _ in range(self.choice([0, 1, 2, 5]))]
            records += [self.choice([None, {}, {"note": 1}])] * self.chance(0.1)
            row = builders.make_envelope(envelope_id, *records, received=received_at)
            rows.append(
                (envelope_id, received_at, self.choice(BAD_BODIES))
                if self.chance(0.08)
                else row
            )
        return rows

    def alert_record(self, violations: list[tuple]) -> dict:
        owner = {
            "first_name": self.choice(NAMES),
            "last_name": "Lee",
            "myphone": self.choice(PHONES),
        }
        payload = {**self.fields_about(violations[:12]), **owner}
        if self.chance(0.1):
            del payload[self.choice(list(payload))]
        encoded_data = base64.encodebytes(json.dumps(payload).encode()).decode()
        edge_case_data = [None, "", "%%%", "e3 0=", "e30=", "W10=", "eyJhIjo="]
        return {
            "kinesis": {
                "data": (
                    self.choice(edge_case_data) if self.chance(0.1) else encoded_data
                )
            }
        }

    def change_record(self, violations: list[tuple]) -> dict:
        event_name = self.choice(
            ["INSERT", "INSERT", "MODIFY", "REMOVE", "remove", None]
        )
        sequence = self.choice(
            [9, 10, "0010", 10**30 + self.randrange(9), 10**38, "-1", "", None]
        )
        fields = self.fields_about(violations[: self.choice([12, 100])])
        fields["speed"] = self.choice(
            ["80", "80", "007", "-0", "70", "80.5", "+80", "2147483648", None]
        )
        if self.chance(0.05):
            fields["licensePlate"] = None
        elif self.chance(0.3):
            new_timestamp = builders.format_timestamp(
                builders.at(days=self.randrange(30))
            )
            fields.update(iottimestamp=new_timestamp, speed="90")
        record = builders.change_record(event_name, sequence, **fields)
        if self.chance(0.08):
            record["dynamodb"]["NewImage"] = self.choice(
                [None, {}, {"speed": {"S": "80"}}]
            )
        return record

    def archive_objects(self, violations: list[tuple]) -> list[tuple]:
        rows = []
        for object_id, timestamp in zip(self.ids(80), self.clock(builders.START, 80)):
            body = ""
            for _ in range(self.choice([0, 1, 3, 6])):
                fields = (
                    self.fields_about(violations[:60])
                    if self.chance(0.8)
                    else self.fields(timestamp)
                )
                if self.chance(0.1):
                    fields["city"] = self.choice(
                        ['x","state":"y', 'x","speed":1}', 'x","latitude":"']
                    )
                body += builders.make_legacy_archive_record(**fields)
                body += self.choice(["", "", "", "\n\n", " "])
            body = self.choice(
                [body, body, body, body[7:], body[:-9], "\n" + body, None]
            )
            rows.append((object_id, timestamp, body))
        return rows
