"""Retention job that limits the size of the violation table by archiving expired rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from milepost.functions.payloads import first_missing_key
from milepost.operators.joins import lookup_join
from milepost.records.archive import format_archive_line, get_latest_records
from milepost.records.readings import clock_time
from milepost.schemas import READING_FIELDS, READING_KEYS, STREAM_ORDER, VIOLATION_KEY
from milepost.scratch import materialize
from milepost.sources.commit_log import CommitLog
from milepost.sources.keyed_table import DELETED
from milepost.sources.violation_table import ViolationTable


def archive_expired_violations(
    table: ViolationTable, objects_df: DataFrame, archive: CommitLog, cutoff: datetime
) -> DataFrame:
    """Archive and delete violations that occurred before ``cutoff``; return each row's ``action``.

    A row with a null field is ``held`` in the table, since the archive only accepts complete
    records. A row is ``dropped`` if the legacy archive (``objects_df``) has an identical record,
    and otherwise ``moved``: appended to ``archive`` as a line. Rows are deleted only after they are
    archived, and reruns add no duplicates, so the job can be safely interrupted at any point.
    """
    fields = struct(*READING_FIELDS)
    is_expired = clock_time() < lit(cutoff)
    archived_df = (
        get_latest_records(objects_df)
        .where(is_expired)
        .select(*VIOLATION_KEY, fields.alias("archived"))
    )
    action = (
        when(first_missing_key(READING_KEYS).isNotNull(), "held")
        .when(col("archived") == fields, "dropped")
        .otherwise("moved")
    )
    joined_df = lookup_join(
        table.read().where(is_expired), archived_df, VIOLATION_KEY, "left"
    )
    actions_df = materialize(joined_df.withColumn("action", action).drop("archived"))
    moved_df = actions_df.where(col("action") == "moved")
    archive.append_new(moved_df.select(format_archive_line().alias("line")), ["line"])
    # Tombstones carry the archived version, so a newer version written concurrently is preserved.
    tombstones_df = actions_df.where(col("action") != "held").select(
        *VIOLATION_KEY, *STREAM_ORDER
    )
    table.upsert(tombstones_df.withColumn(DELETED, lit(True)))
    table.compact(keep_deletions=False)
    return actions_df.select(*VIOLATION_KEY, "action")
