"""Schemas of the click records, the messages that carry them and the archives."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A click as clients send it: article id as text, action, epoch-ms event time.
EVENT = _struct(("articleId", StringType()), ("action", StringType()), ("eventTime", LongType()))

# One finished window count, bounds in epoch ms (start inclusive, end exclusive).
COUNT = _struct(
    ("articleId", StringType()),
    ("count", LongType()),
    ("windowStart", LongType()),
    ("windowEnd", LongType()),
)

CLICK_EVENTS = _struct(
    ("seq", LongType()),
    ("articleId", StringType()),
    ("action", StringType()),
    ("eventTime", LongType()),
    ("source_partition", IntegerType()),
)

CLICK_MESSAGES = _struct(
    ("ingest_seq", LongType()),
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("msg_key", StringType()),
    ("value", BinaryType()),
    ("broker_time", TimestampType()),
)

COUNT_MESSAGES = _struct(
    ("ingest_seq", LongType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("msg_key", StringType()),
    ("producer_job", StringType()),
    ("value", BinaryType()),
    ("broker_time", TimestampType()),
)

OFFSET_COMMITS = _struct(
    ("commit_id", LongType()),
    ("group_id", StringType()),
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("committed_offset", LongType()),
    ("committed_at", TimestampType()),
    ("leader_epoch", IntegerType()),
)

PRODUCER_SENDS = _struct(
    ("send_id", LongType()),
    ("click_no", LongType()),
    ("producer", StringType()),
    ("topic", StringType()),
    ("sent_at", TimestampType()),
    ("acked_at", TimestampType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("error", StringType()),
    ("msg_key", StringType()),
    ("value", BinaryType()),
)

DEMO_RUNS = _struct(
    ("run_id", LongType()),
    ("n_events", LongType()),
    ("events_per_second", IntegerType()),
    ("start_ms", LongType()),
    ("order_key", StringType()),
)

JOB_LOG_LINES = _struct(
    ("line_id", LongType()),
    ("logged_at", TimestampType()),
    ("host", StringType()),
    ("level", StringType()),
    ("logger", StringType()),
    ("message", StringType()),
)

# Optional column of a bounded stream: set only on end-of-input markers,
# carrying the time up to which the input is complete.
END_OF_INPUT = "end_of_input_ms"

TABLES = {
    "click_events": CLICK_EVENTS,
    "click_messages": CLICK_MESSAGES,
    "count_messages": COUNT_MESSAGES,
    "offset_commits": OFFSET_COMMITS,
    "demo_runs": DEMO_RUNS,
    "producer_sends": PRODUCER_SENDS,
    "job_log_lines": JOB_LOG_LINES,
}
