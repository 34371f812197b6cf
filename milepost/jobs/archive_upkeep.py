"""Legacy archive maintenance: recovery, compaction and reconciliation with the violation table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from milepost.records import archive
from milepost.records.readings import event_date
from milepost.schemas import PLATE, READING_FIELDS, VIOLATION_KEY
from milepost.scratch import materialize
from milepost.sources.versions import DailyTable, WriteResult, publish

RECONCILIATION_OUTCOMES = ("equal", "different", "store_only", "archive_only")


def recover_archive(objects_df: DataFrame, output_path: str) -> DataFrame:
    """Write intact records to ``records`` as JSON Lines and corrupt fragments to ``quarantine``.

    Both outputs include the source object and position. Returns their union, read back from storage.
    """
    fragments_df = materialize(archive.parse_archive_fragments(objects_df))
    lineage_cols = ("object_id", "pos")
    valid_df = fragments_df.where(archive.is_recovered()).select(
        *lineage_cols, *READING_FIELDS
    )
    output_df = valid_df.withColumnRenamed(PLATE, "licensePlate")
    records_df = publish(output_df, f"{output_path}/records", file_format="json").toDF(
        *valid_df.columns
    )
    corrupt_df = fragments_df.where(~archive.is_recovered()).select(
        *lineage_cols, "status", "damaged_text"
    )
    return records_df.select(
        *lineage_cols, lit("ok").alias("status"), *READING_FIELDS
    ).unionByName(
        publish(corrupt_df, f"{output_path}/quarantine"), allowMissingColumns=True
    )


def compact_archive(objects_df: DataFrame, output_path: str) -> WriteResult:
    """Write the latest version of each archived violation to a Parquet table partitioned by day."""
    latest_df = archive.get_latest_records(objects_df).withColumn("day", event_date())
    table = DailyTable(objects_df.sparkSession, output_path, latest_df.schema)
    table.replace_days(latest_df)
    return WriteResult(table.read(), table.paths())


def reconcile_archive(
    objects_df: DataFrame, stored_df: DataFrame, output_path: str
) -> DataFrame:
    """Compare the archive with the violation table and write the keys of mismatched records.

    Returns daily counts for each of the ``RECONCILIATION_OUTCOMES``.
    """
    values = struct(*[name for name in READING_FIELDS if name not in VIOLATION_KEY])
    table_df = stored_df.select(*VIOLATION_KEY, values.alias("stored"))
    archive_df = archive.get_latest_records(objects_df).select(
        *VIOLATION_KEY, values.alias("archived")
    )
    outcome = (
        when(isnull("archived"), "store_only")
        .when(isnull("stored"), "archive_only")
        .when(col("stored") == col("archived"), "equal")
        .otherwise("different")
    )
    joined_df = table_df.join(archive_df, list(VIOLATION_KEY), "full")
    outcomes_df = materialize(
        joined_df.select(*VIOLATION_KEY, outcome.alias("outcome"))
    )
    publish(outcomes_df.where(col("outcome") != "equal"), output_path)
    return outcomes_df.groupBy(event_date().alias("day")).agg(
        *[
            count_if(col("outcome") == name).alias(f"n_{name}")
            for name in RECONCILIATION_OUTCOMES
        ]
    )
