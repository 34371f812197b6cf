"""Readers for the input tables and the driver registry."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import REGISTRY_FIELDS, TABLE_SCHEMAS
from milepost.sources.replay import Replay
from milepost.sources.versions import get_current_paths

_ARRIVAL_TIME_COLUMNS = {
    "reading_messages": "arrived_at",
    "alert_envelopes": "received_at",
    "change_envelopes": "received_at",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a directory, using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def replay_table(spark: SparkSession, folder: str, name: str) -> Replay:
    """Create a replay that streams a stored message or envelope table in arrival order."""
    return Replay.evenly(read_table(spark, folder, name), _ARRIVAL_TIME_COLUMNS[name])


def read_registry(
    spark: SparkSession, source: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the four driver columns from any Spark data source, such as ``parquet`` or ``jdbc``.

    ``options`` holds the path or the connection settings. For a large database table, include
    ``partitionColumn``, its bounds and ``numPartitions`` to parallelize the scan.
    Every call reloads the source, so a running stream picks up new drivers. If the path is a
    versioned output published by this library, only the latest version is read.
    """
    if "path" in options:
        options = {**options, "path": get_current_paths(spark, options["path"])[0]}
    registry_df = spark.read.format(source).options(**options).load()
    return registry_df.select(*REGISTRY_FIELDS).toDF(*REGISTRY_FIELDS)
