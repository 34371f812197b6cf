"""Maintenance jobs that apply the registry's edit log."""

import posixpath
import uuid

from pyspark.sql import DataFrame

from milepost.folders import Folder
from milepost.operators.joins import lookup_join
from milepost.records import edits
from milepost.schemas import PLATE
from milepost.sources.versions import publish


def merge_registry(
    registry_df: DataFrame, edits_df: DataFrame, output_path: str
) -> DataFrame:
    """Write the registry with all edits applied. The merge is idempotent."""
    return publish(edits.apply_edits(registry_df, edits_df), output_path)


def write_history(
    registry_df: DataFrame, edits_df: DataFrame, output_path: str
) -> DataFrame:
    """Write each plate's history of alert recipients, with validity intervals."""
    return publish(edits.build_driver_history(registry_df, edits_df), output_path)


def purge_deregistered(
    stored_df: DataFrame, edits_df: DataFrame, output_path: str
) -> DataFrame:
    """Copy the stored violations to a new directory, excluding deregistered plates.

    Rows must be physically deleted, so the copy has no older versions or tombstones that could
    retain purged data. The directory is created atomically, and a rerun succeeds if the existing
    output matches, so the job is safe to retry. Raises ``FileExistsError`` if the output differs.
    """
    spark = stored_df.sparkSession
    retained_df = lookup_join(
        stored_df, edits.get_deregistered_plates(edits_df), [PLATE], "left_anti"
    )
    parent_path, name = posixpath.split(output_path.rstrip("/"))
    parent_folder = Folder(spark, parent_path or ".")
    is_rerun = parent_folder.exists(name)
    if not is_rerun:
        staging_name = f"_pending-{uuid.uuid4().hex}"
        retained_df.write.parquet(f"{parent_folder.path}/{staging_name}")
        parent_folder.rename(staging_name, name)
    output_df = spark.read.schema(stored_df.schema).parquet(output_path)
    if (
        is_rerun
        and not output_df.exceptAll(retained_df)
        .union(retained_df.exceptAll(output_df))
        .isEmpty()
    ):
        raise FileExistsError(
            f"{output_path} holds other rows; purge into a new folder"
        )
    return output_df
