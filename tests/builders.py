"""Builders for small test inputs. All people, plates, phone numbers and places are fictional."""

import base64
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.streams import Channel

START = datetime(2024, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(9,6)": pa.decimal128(9, 6),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def format_timestamp(timestamp: datetime) -> str:
    return str(timestamp.replace(tzinfo=None))


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table for a DDL schema or input table name, padding short rows with nulls."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type.lower()]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_reading(**overrides: object) -> dict:
    return {
        "iottimestamp": "2024-03-04 10:00:00.120000",
        "licensePlate": "AB-123",
        "longitude": "-71.500000",
        "latitude": "42.250000",
        "city": "Northfield",
        "state": "Ohio",
        "speed": "88",
        **overrides,
    }


def message(
    message_id: int,
    arrived_at: datetime | None = None,
    device: str = "cam",
    **fields: object,
) -> tuple:
    payload = json.dumps(make_reading(**fields)).encode()
    return message_id, "shard-00", device, arrived_at or at(seconds=message_id), payload


def alert(**overrides: object) -> dict:
    owner = {"first_name": "Sam", "last_name": "Rivera", "myphone": "2025550101"}
    return make_reading(**{"speed": 88, **owner, **overrides})


def alert_record(content: object) -> dict:
    return {
        "kinesis": {"data": base64.b64encode(json.dumps(content).encode()).decode()}
    }


def change_record(event_name: str | None, sequence: object, **fields: object) -> dict:
    image = {
        key: {"N" if key == "speed" else "S": value}
        for key, value in make_reading(**fields).items()
    }
    change = {
        "Keys": {key: image[key] for key in ("licensePlate", "iottimestamp")},
        "SequenceNumber": None if sequence is None else str(sequence),
    }
    if event_name != "REMOVE":
        change["NewImage"] = image
    return {"eventName": event_name, "dynamodb": change}


def make_envelope(
    envelope_id: int, *records: object, received: datetime | None = None
) -> tuple:
    return (
        envelope_id,
        received or at(seconds=envelope_id),
        json.dumps({"Records": records}),
    )


def make_legacy_archive_record(**fields: object) -> str:
    """Serialize a record in the legacy archive format, which does not escape values."""
    values = make_reading(**fields)
    speed = values.pop("speed")
    string_fields = ",".join(f'"{key}":"{value}"' for key, value in values.items())
    return f'{{{string_fields},"speed":{speed}}}'


class InputStream:
    """A file-based streaming source that tests can append rows to."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "reading_messages"
    ):
        self.folder = folder / table
        self.folder.mkdir()
        self._table = table
        self.stream = Channel.folder(str(self.folder)).read(spark, TABLE_SCHEMAS[table])

    def add(self, *rows: tuple) -> DataFrame:
        staging_path = self.folder / "_incoming"
        pq.write_table(make_arrow_table(self._table, list(rows)), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self.stream


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
