"""Streaming message sources and sinks, backed by any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from milepost.schemas import MESSAGE_SCHEMA
from milepost.sources.commit_log import Batch, CommitLog

FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text")
# By default, text-based formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Derives message columns from the records of a single Kafka topic. The key is the device name.
KAFKA_COLUMN_MAPPING = {
    "message_id": "offset * 65536 + partition",
    "shard_id": "concat_ws('-', topic, partition)",
    "client_id": "key",
    "arrived_at": "timestamp",
    "payload": "value",
}


class MessageSink(Protocol):
    """A destination for a job's messages, such as a ``CommitLog``."""

    def send(self, df: DataFrame, batch: Batch | None = None) -> None: ...


@dataclass(frozen=True)
class Channel:
    """Source or sink configuration: a Spark ``format``, its ``options``, and a column mapping.

    File formats require the ``path`` option. ``columns`` maps the library's column names to the
    external ones, where they differ. When reading from a connector, which defines its own schema,
    the mapped values may also be SQL expressions.
    """

    format: str
    options: Mapping[str, str]
    columns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def folder(cls, path: str) -> "Channel":
        """Create a channel for the Parquet files in a directory and its subdirectories."""
        return cls("parquet", {"path": path})

    @classmethod
    def from_topic(cls, servers: str, topic: str) -> "Channel":
        """Create a channel that reads device messages from all partitions of a Kafka topic."""
        options = {"kafka.bootstrap.servers": servers, "startingOffsets": "earliest"}
        return cls("kafka", {**options, "subscribe": topic}, KAFKA_COLUMN_MAPPING)

    @classmethod
    def to_topic(cls, servers: str, topic: str) -> "Channel":
        """Create a channel that writes device messages or alerts to a Kafka topic."""
        options = {"kafka.bootstrap.servers": servers, "topic": topic}
        return cls("kafka", options, {"client_id": "key", "payload": "value"})

    def read(self, spark: SparkSession, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""
        reader = spark.readStream.format(self.format)
        if self.format in FILE_FORMATS:
            reader = reader.schema(self._outside(schema)).option(
                "recursiveFileLookup", True
            )
        return self.conform(reader.options(**self.options).load(), schema)

    def conform(self, source_df: DataFrame, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Cast and rename the source columns to match the schema."""
        to_column = col if self.format in FILE_FORMATS else expr
        cast_cols = [to_column(f.name).cast(f.dataType) for f in self._outside(schema)]
        return source_df.select(*cast_cols).toDF(*StructType.fromDDL(schema).names)

    def sink(self, spark: SparkSession, schema: str = MESSAGE_SCHEMA) -> MessageSink:
        """Create a sink for the schema: exactly-once for files, at-least-once for connectors."""
        names = StructType.fromDDL(schema).names
        external_schema = self._outside(schema)
        if self.format not in FILE_FORMATS:
            return _RenamingSink(names, external_schema.names, _ConnectorSink(self))
        options = {**_TIMESTAMP_OPTIONS, **self.options}
        commit_log = CommitLog(
            spark, options.pop("path"), external_schema, self.format, options
        )
        commit_log.folder.create()
        return _RenamingSink(names, external_schema.names, commit_log)

    def _outside(self, schema: str) -> StructType:
        renamed_fields = [
            StructField(self.columns.get(column.name, column.name), column.dataType)
            for column in StructType.fromDDL(schema)
        ]
        return StructType(renamed_fields)


@dataclass(frozen=True)
class _RenamingSink:
    names: list[str]
    new_names: list[str]
    target: MessageSink

    def send(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.target.send(df.select(*self.names).toDF(*self.new_names), batch)


@dataclass(frozen=True)
class _ConnectorSink:
    channel: Channel

    def send(self, df: DataFrame, batch: Batch | None = None) -> None:
        df.write.format(self.channel.format).options(**self.channel.options).save(
            mode="append"
        )
