"""Envelopes: batches of records, ``{"Records": [...]}``, consumed by the notifier and archiver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from milepost.functions.payloads import is_well_formed, parse_json_object

OK, BROKEN = "ok", "broken_envelope"

QUARANTINE_SCHEMA = "envelope_id BIGINT, pos INT, reason STRING, raw STRING"
REPORT_SCHEMA = "envelope_id BIGINT, n_records BIGINT, n_rejected BIGINT"


def count_records(envelopes_df: DataFrame) -> DataFrame:
    """Count each envelope's records, valid or not. ``n_records`` is null for a malformed body."""
    n_records = array_size("records").alias("n_records")
    return _with_records(envelopes_df).select("envelope_id", n_records)


def explode_records(envelopes_df: DataFrame) -> DataFrame:
    """Return one row per record, with its zero-based ``pos`` and its JSON text in ``raw``.

    An empty or malformed (``broken``) envelope yields one row with a null ``pos`` so that it can
    still be reported; a malformed body is kept in ``raw``. Records remain strings here so that a
    schema mismatch in one does not affect the parsing of the others.
    """
    parsed_df = _with_records(envelopes_df).select(
        "envelope_id",
        "received_at",
        isnull("records").alias("broken"),
        when(isnull("records"), col("body")).alias("body"),
        "records",
    )
    records_df = parsed_df.select("*", posexplode_outer("records").alias("pos", "raw"))
    return records_df.withColumn("raw", coalesce("raw", "body")).drop("records", "body")


def with_status(records_df: DataFrame, error_reason: Column) -> DataFrame:
    """Add ``status``: ``broken_envelope``, the error reason or ``ok``; null for empty envelopes."""
    status = when(col("broken"), BROKEN).when(
        isnotnull("pos"), coalesce(error_reason, lit(OK))
    )
    return records_df.withColumn("status", status).drop("broken")


def is_ok() -> Column:
    """Return whether a decoded record is valid."""
    return col("status") == OK


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return invalid records and malformed envelopes with their rejection reason and raw text."""
    return decoded_df.where(~is_ok()).select(
        "envelope_id", "pos", col("status").alias("reason"), "raw"
    )


def build_envelope_report(decoded_df: DataFrame) -> DataFrame:
    """Count each envelope's total records (null if it is malformed) and rejected records."""
    is_valid_envelope = count_if(col("status") == BROKEN) == 0
    return decoded_df.groupBy("envelope_id").agg(
        when(is_valid_envelope, count("pos")).alias("n_records"),
        count_if(isnotnull("pos") & ~is_ok()).alias("n_rejected"),
    )


def _with_records(envelopes_df: DataFrame) -> DataFrame:
    """Parse each body into a ``records`` array, which is null if the body is malformed."""
    parsed_body = col("records")
    parsed_df = envelopes_df.withColumn(
        "records", parse_json_object(col("body"), "Records ARRAY<STRING>")
    )
    return parsed_df.withColumn(
        "records", when(is_well_formed(parsed_body), parsed_body["Records"])
    )
