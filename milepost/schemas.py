"""Record schemas. All schemas are declared explicitly; none are inferred from data.

``*_KEYS`` are names as they appear in JSON and CSV headers. ``*_FIELDS`` are column names, which
are always lowercase. Order matters in both, because it determines the order of JSON keys.
"""

PLATE = "licenseplate"
DEVICE = "client_id"

SIGHTING_KEYS = ("licensePlate", "longitude", "latitude", "city", "state", "speed")
READING_KEYS = ("iottimestamp", *SIGHTING_KEYS)
DRIVER_FIELDS = ("first_name", "last_name", "myphone")
ALERT_KEYS = (*READING_KEYS, *DRIVER_FIELDS)

SIGHTING_FIELDS = tuple(key.lower() for key in SIGHTING_KEYS)
READING_FIELDS = tuple(key.lower() for key in READING_KEYS)
ALERT_FIELDS = tuple(key.lower() for key in ALERT_KEYS)
REGISTRY_FIELDS = ("first_name", "last_name", PLATE, "myphone")

VIOLATION_KEY = (PLATE, "iottimestamp")
STREAM_ORDER = ("arrived_at", "message_id")

MESSAGE_SCHEMA = "message_id BIGINT, shard_id STRING, client_id STRING, arrived_at TIMESTAMP, payload BINARY"
VIOLATION_SCHEMA = (
    "iottimestamp STRING, licenseplate STRING, longitude STRING, latitude STRING, "
    "city STRING, state STRING, speed INT"
)
DRIVER_SCHEMA = "first_name STRING, last_name STRING, myphone STRING"
REGISTRY_SCHEMA = (
    "first_name STRING, last_name STRING, licenseplate STRING, myphone STRING"
)
ENVELOPE_SCHEMA = "envelope_id BIGINT, received_at TIMESTAMP, body STRING"

# CSV dialect used by devices and spreadsheets: doubled quotes, literal backslashes, no trimming.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SIGHTING_CSV_SCHEMA = ", ".join(f"{key} STRING" for key in SIGHTING_KEYS)
MASTER_CSV_SCHEMA = (
    "first_name STRING, last_name STRING, licensePlate STRING, email STRING, address STRING, "
    "phoneNumber STRING, longitude DECIMAL(9,6), latitude DECIMAL(9,6), city STRING, "
    "state STRING, speed INT"
)

TABLE_SCHEMAS = {
    "reading_messages": MESSAGE_SCHEMA,
    "driver_registry": f"{REGISTRY_SCHEMA}, email STRING, address STRING",
    "registry_changes": (
        f"change_id BIGINT, changed_at TIMESTAMP, change_kind STRING, licenseplate STRING, {DRIVER_SCHEMA}"
    ),
    "master_records": MASTER_CSV_SCHEMA.lower(),
    "sighting_lines": "file_id BIGINT, line_no INT, seen_at TIMESTAMP, line_text STRING",
    "stored_violations": VIOLATION_SCHEMA,
    "alert_envelopes": ENVELOPE_SCHEMA,
    "change_envelopes": ENVELOPE_SCHEMA,
    "archive_objects": "object_id BIGINT, delivered_at TIMESTAMP, body STRING",
}
