"""CSV I/O for round-trip-safe exports and device sighting files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from milepost.operators.sequences import BlockedWindow
from milepost.records.sightings import with_csv_fields
from milepost.schemas import CSV_DIALECT, SIGHTING_FIELDS
from milepost.sources.commit_log import CommitLog
from milepost.sources.versions import get_current_paths

# Multiline CSV files are not splittable (one task reads each file), so keep export files small.
_EXPORT_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "maxRecordsPerFile": "1000000",
}
# Use Unicode noncharacters as the delimiter and quote so that each line is read as a single field.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff", "quote": "\ufffe"}


def open_csv_export(spark: SparkSession, path: str, schema: str) -> CommitLog:
    """Open a commit log of CSV files with headers, preserving line breaks inside fields."""
    return CommitLog(spark, path, schema, "csv", _EXPORT_OPTIONS)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest version written through ``open_csv_export``, with lowercase column names."""
    df = open_csv_export(spark, path, schema).read_latest()
    return df.toDF(*map(str.lower, df.columns))


def read_sightings(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read device files as one sighting per line, mapping fields by position rather than header.

    Empty and missing fields are null; extra fields and blank lines are ignored. For a directory
    versioned by this library, this and ``read_sighting_lines`` read only the latest version.
    """
    reader = spark.read.schema("line_text STRING").options(**_WHOLE_LINE_OPTIONS)
    lines_df = reader.csv(get_current_paths(spark, path), header=header)
    return with_csv_fields(lines_df).select(*SIGHTING_FIELDS)


def read_sighting_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read device files into the ``sighting_lines`` schema, numbering the lines in each file.

    Lines have no timestamp, so each is assigned the file's modification time plus one microsecond
    per line. This keeps the keys of two sightings of the same plate distinct.
    """
    lines_df = spark.read.text(
        get_current_paths(spark, path), recursiveFileLookup=True
    ).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        unix_micros("_metadata.file_modification_time").alias("written"),
        col("value").alias("line_text"),
    )
    file_window = BlockedWindow(["file_id"], ["split", "place"], col("split"))
    line_no = (col("number") - 1).cast("int")
    return file_window.number(lines_df, "number").select(
        "file_id",
        line_no.alias("line_no"),
        timestamp_micros(col("written") + line_no).alias("seen_at"),
        "line_text",
    )
