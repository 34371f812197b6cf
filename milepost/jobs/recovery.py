"""Jobs that reprocess violations that never triggered an alert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, when, xxhash64

from milepost.functions.payloads import first_missing_key, payload_bytes, row_to_json
from milepost.operators.joins import lookup_join
from milepost.operators.ranking import first_per_key
from milepost.records import changes, dead_letters, edits, envelopes
from milepost.records.alerts import encode_alerts
from milepost.records.readings import clock_time, is_speeding
from milepost.schemas import (
    DRIVER_FIELDS,
    MESSAGE_SCHEMA,
    READING_FIELDS,
    READING_KEYS,
    VIOLATION_KEY,
)
from milepost.scratch import materialize
from milepost.sources.commit_log import CommitLog
from milepost.sources.versions import publish

# A recovered message also records the ID of its source dead letter and its position within it.
RECOVERED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, letter_id BIGINT, pos INT"


def replay_dead_letters(
    messages_df: DataFrame, stream: CommitLog, output_path: str
) -> None:
    """Append dead letters to ``output_path`` and republish their violations as valid messages.

    ``stream`` uses ``MESSAGE_SCHEMA`` or ``RECOVERED_MESSAGE_SCHEMA``. The job is idempotent.
    """
    dead_letters_df = materialize(dead_letters.find_dead_letters(messages_df))
    CommitLog(messages_df.sparkSession, output_path, dead_letters_df.schema).append_new(
        dead_letters_df, ["message_id"]
    )
    recovered_df = dead_letters.recover_violations(dead_letters_df).withColumns(
        {
            "letter_id": col("message_id"),
            "message_id": xxhash64("message_id", "pos"),
            "payload": payload_bytes(row_to_json(READING_KEYS)),
        }
    )
    stream.append_new(recovered_df, ["message_id"])


def find_missed_violations(
    feed_df: DataFrame, stored_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Return non-deleted change feed violations missing from both ``stored_df`` and ``alerts_df``.

    Only the change with the highest sequence number is used per key, so retries have no effect.
    """
    operations_df = changes.to_replica_operations(changes.decode_envelopes(feed_df))
    newest_first = [desc(name) for name in changes.CHANGE_ORDER]
    latest_df = first_per_key(
        operations_df.where(envelopes.is_ok()), VIOLATION_KEY, newest_first
    )
    active_df = latest_df.where(~col("deleted") & is_speeding())
    known_keys_df = (
        stored_df.select(*VIOLATION_KEY)
        .union(alerts_df.select(*VIOLATION_KEY))
        .distinct()
    )
    missed_df = lookup_join(active_df, known_keys_df, VIOLATION_KEY, "anti")
    return missed_df.select(*READING_FIELDS, "received_at")


def redrive_alerts(
    missed_df: DataFrame,
    registry_df: DataFrame,
    edits_df: DataFrame,
    alert_log: CommitLog,
    quarantine_path: str,
) -> None:
    """Publish an alert for the driver registered to the plate at the time of each missed violation.

    Reruns do not publish duplicate alerts. Violations rejected with ``no_driver`` or
    ``incomplete_driver`` are written to ``quarantine_path`` as a new version.
    """
    missed_df = materialize(missed_df.withColumn("clocked_at", clock_time()))
    reason = when(~col("matched"), "no_driver").when(
        first_missing_key(DRIVER_FIELDS).isNotNull(), "incomplete_driver"
    )
    enriched_df = edits.with_driver_as_of(
        missed_df, registry_df, edits_df, "clocked_at", ["iottimestamp"]
    )
    classified_df = materialize(enriched_df.withColumn("reason", reason))
    publish(
        classified_df.dropna(subset="reason").select(*READING_FIELDS, "reason"),
        quarantine_path,
    )
    metadata_cols = {
        "message_id": xxhash64(*VIOLATION_KEY),
        "arrived_at": col("received_at"),
    }
    valid_df = classified_df.where(isnull("reason")).withColumns(metadata_cols)
    alert_log.append_new(encode_alerts(valid_df), ["message_id"])
