"""CDC feed of the violations table: DynamoDB-style row images with type-tagged attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lpad,
    struct,
    to_json,
    unix_micros,
    when,
)

from milepost.functions.numbers import strict_int
from milepost.functions.payloads import first_missing_key, parse_json_object
from milepost.operators.columns import with_column_no_pushdown
from milepost.operators.joins import lookup_join
from milepost.operators.sequences import BlockedWindow
from milepost.records import envelopes
from milepost.schemas import (
    PLATE,
    READING_FIELDS,
    READING_KEYS,
    STREAM_ORDER,
    VIOLATION_KEY,
)

INSERT = "INSERT"
MODIFY = "MODIFY"
REMOVE = "REMOVE"
# Sort columns for the operations on a key; the latest operation sorts last.
CHANGE_ORDER = ("sequence", "envelope_id", "pos")

# String attributes are tagged S and numeric attributes N.
_ATTRIBUTE_TYPES = {key: "N" if key == "speed" else "S" for key in READING_KEYS}
_KEY_ATTRIBUTES = ("licensePlate", "iottimestamp")
_VALUE_FIELDS = tuple(name for name in READING_FIELDS if name not in VIOLATION_KEY)


def _build_image_schema(keys: tuple[str, ...]) -> str:
    return "STRUCT<{}>".format(
        ", ".join(f"{key}: STRUCT<{_ATTRIBUTE_TYPES[key]}: STRING>" for key in keys)
    )


# Schema of a change record. Field names match the case used in the JSON.
_RECORD_SCHEMA = (
    f"eventName STRING, dynamodb STRUCT<Keys: {_build_image_schema(_KEY_ATTRIBUTES)}, "
    f"NewImage: {_build_image_schema(READING_KEYS)}, SequenceNumber: STRING>"
)


def decode_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Parse each record into ``event_name``, ``sequence_number``, ``key`` and the reading fields.

    ``status`` is ``ok``, ``no_image``, ``missing_attribute`` or ``bad_speed``. The reading fields
    are null unless it is ``ok``. See ``envelopes.explode_records`` for envelopes without records.
    """
    records_df = envelopes.explode_records(envelopes_df)
    records_df = with_column_no_pushdown(
        records_df, "record", parse_json_object(col("raw"), _RECORD_SCHEMA)
    )
    change = col("record.dynamodb")
    record_key = struct(
        *[change["Keys"][key]["S"].alias(key.lower()) for key in _KEY_ATTRIBUTES]
    )
    flattened_df = records_df.withColumns(
        {
            "event_name": col("record.eventName"),
            "sequence_number": change["SequenceNumber"],
            "key": record_key,
            **{
                key.lower(): change["NewImage"][key][tag]
                for key, tag in _ATTRIBUTE_TYPES.items()
            },
        }
    )
    speed = strict_int(col("speed"))
    error_reason = (
        when(change["NewImage"].isNull(), "no_image")
        .when(first_missing_key(READING_KEYS).isNotNull(), "missing_attribute")
        .when(speed.isNull(), "bad_speed")
    )
    validated_df = (
        envelopes.with_status(flattened_df, error_reason)
        .withColumn("speed", speed)
        .drop("record")
    )
    return validated_df.withColumns(
        {name: when(envelopes.is_ok(), col(name)) for name in READING_FIELDS}
    )


def get_complete_changes(envelopes_df: DataFrame) -> DataFrame:
    """Return the valid change records, whose new image contains all seven reading fields."""
    return decode_envelopes(envelopes_df).where(envelopes.is_ok())


def to_replica_operations(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded records to replica operations: a delete if ``deleted``, otherwise an upsert.

    A delete requires a key but no image. Both require a sequence number, parsed into ``sequence``.
    """
    is_delete = col("event_name").eqNullSafe(REMOVE)
    raw_sequence = col("sequence_number")
    operations_df = decoded_df.withColumns(
        {
            "deleted": is_delete,
            "sequence": when(
                raw_sequence.rlike(r"\A\d{1,38}\z"),
                raw_sequence.try_cast("decimal(38,0)"),
            ),
            **{
                name: when(is_delete, col("key")[name]).otherwise(col(name))
                for name in VIOLATION_KEY
            },
        }
    )
    status = (
        when(isnull("pos"), col("status"))
        .when(isnull("sequence"), "bad_sequence_number")
        .when(~is_delete, col("status"))
        .when(isnull(PLATE) | isnull("iottimestamp"), "missing_key")
        .otherwise(envelopes.OK)
    )
    return operations_df.withColumn("status", status)


def find_changes(violations_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the violations that insert or modify a row when upserted in stream order.

    ``stored_df`` contains the existing rows for their keys. Adds ``event_name`` and ``old_speed``.
    """
    image = struct(*_VALUE_FIELDS)
    key_window = BlockedWindow.balanced(violations_df, VIOLATION_KEY, *STREAM_ORDER)
    stored_images_df = stored_df.select(*VIOLATION_KEY, image.alias("stored"))
    upserts_df = key_window.lag(violations_df, "previous", image)
    upserts_df = lookup_join(upserts_df, stored_images_df, VIOLATION_KEY, "left")
    old_image = coalesce("previous", "stored")
    return upserts_df.where(~image.eqNullSafe(old_image)).select(
        *violations_df.columns,
        when(old_image.isNull(), INSERT).otherwise(MODIFY).alias("event_name"),
        old_image["speed"].alias("old_speed"),
    )


def with_envelope(changes_df: DataFrame) -> DataFrame:
    """Add envelope columns to each change, in the format ``decode_envelopes`` expects."""

    def build_image(keys: tuple[str, ...]) -> Column:
        def build_attribute(key: str) -> Column:
            tagged_value = struct(
                col(key.lower()).cast("string").alias(_ATTRIBUTE_TYPES[key])
            )
            return when(isnotnull(key.lower()), tagged_value).alias(key)

        return struct(*map(build_attribute, keys))

    # Encode stream order as one number: arrival time, then message ID offset to be non-negative.
    unsigned_id = col("message_id").cast("decimal(20,0)") - lit(-(2**63))
    sequence = concat(
        unix_micros("arrived_at"), lpad(unsigned_id.cast("string"), 20, "0")
    )
    change = struct(
        build_image(_KEY_ATTRIBUTES).alias("Keys"),
        build_image(READING_KEYS).alias("NewImage"),
        sequence.alias("SequenceNumber"),
    )
    record = struct(col("event_name").alias("eventName"), change.alias("dynamodb"))
    return changes_df.withColumns(
        {
            "envelope_id": col("message_id"),
            "received_at": col("arrived_at"),
            "body": to_json(struct(array(record).alias("Records"))),
        }
    )
