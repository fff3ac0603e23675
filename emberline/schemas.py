"""Explicit schemas for the feeds and stores. Schema inference is not used."""

# `seq` is the arrival order within a feed: unique and non-null, but not contiguous.
# `ts` is event time (sensor clock, epoch seconds); `ingest_time` comes from the collector's clock.
READINGS = "seq bigint, id string, ts bigint, temperature double"
TIMED_READINGS = f"{READINGS}, ingest_time timestamp"
LINES = "seq bigint, line string"
FILE_LINES = "seq bigint, file_name string, line string"
TIMED_LINES = f"{LINES}, ingest_time timestamp"
MESSAGES = (
    "msg_offset bigint, topic string, partition_no bigint, msg_time timestamp, "
    "msg_key string, payload string"
)
GROUP_OFFSETS = "group_id string, topic string, partition_no bigint, next_offset bigint"
LATEST_TEMPERATURES = "id string, temperature double"
HASH_FIELDS = "hash_field string, hash_value string"

TABLES = {
    "sensor_readings": TIMED_READINGS,
    "sensor_lines": FILE_LINES,
    "sensor_messages": MESSAGES,
    "group_offsets": GROUP_OFFSETS,
    "text_lines": TIMED_LINES,
    "sensor_temp": LATEST_TEMPERATURES,
    "sensor_hash": HASH_FIELDS,
}
