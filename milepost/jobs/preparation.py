"""Ingestion jobs for the master table and device sightings files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from milepost.functions.times import utc_day
from milepost.records import master as master_records
from milepost.records import sightings
from milepost.records.registry import with_first_driver
from milepost.schemas import MASTER_CSV_SCHEMA, SIGHTING_CSV_SCHEMA
from milepost.sources.commit_log import CommitLog
from milepost.sources.csv_files import open_csv_export, read_export
from milepost.sources.streams import MessageSink
from milepost.sources.versions import (
    DailyTable,
    WriteResult,
    get_current_paths,
    collect_distinct_days,
    publish,
)


def export_master(master_df: DataFrame, output_path: str) -> WriteResult:
    """Export the master table as CSV with headers, replacing any previous export.

    Empty strings are read back as null; all other values round-trip unchanged.
    """
    return _export(master_df, output_path, MASTER_CSV_SCHEMA)


def split_master(
    master_df: DataFrame, output_path: str
) -> tuple[WriteResult, WriteResult]:
    """Write the ``registry`` as a table and the ``sightings`` as CSV, replacing previous output."""
    registry_df, sightings_df = master_records.split_master(master_df)
    drivers_df = publish(registry_df, f"{output_path}/registry")
    return (
        WriteResult(
            drivers_df,
            get_current_paths(master_df.sparkSession, f"{output_path}/registry"),
        ),
        _export(sightings_df, f"{output_path}/sightings", SIGHTING_CSV_SCHEMA),
    )


def consolidate_sightings(lines_df: DataFrame, output_path: str) -> None:
    """Compact small device files into headerless CSV files, leaving the data lines unchanged."""
    sightings.filter_non_blank_lines(lines_df).select("line_text").write.text(
        output_path
    )


def publish_sightings(
    lines_df: DataFrame, stream: MessageSink, quarantine_path: str
) -> None:
    """Publish one message per data line to a stream for the main job to consume.

    Rejected lines are appended to ``quarantine_path`` with the rejection reason.
    """
    messages_df = sightings.with_message(lines_df)
    rejected_df = messages_df.dropna(subset="reason").select(
        *lines_df.columns, "reason"
    )
    CommitLog(lines_df.sparkSession, quarantine_path, rejected_df.schema).append(
        rejected_df
    )
    stream.send(messages_df.where(isnull("reason")))


def backfill_violations(
    lines_df: DataFrame, registry_df: DataFrame, output_path: str
) -> WriteResult:
    """Backfill a daily table with violations from sightings files, enriched with driver details.

    Only the partitions for days present in the input are overwritten. Returns the full table.
    """
    violations_df = with_first_driver(
        sightings.find_sighting_violations(lines_df), registry_df
    )
    table = DailyTable(lines_df.sparkSession, output_path, violations_df.schema)
    input_days = collect_distinct_days(
        sightings.drop_header_lines(lines_df).dropna(subset="seen_at"),
        utc_day("seen_at"),
    )
    table.replace_days(violations_df, input_days)
    return WriteResult(table.read(), table.paths())


def _export(df: DataFrame, output_path: str, schema: str) -> WriteResult:
    spark = df.sparkSession
    open_csv_export(spark, output_path, schema).append(df)
    return WriteResult(
        read_export(spark, output_path, schema), get_current_paths(spark, output_path)
    )
