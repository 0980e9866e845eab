"""Publishing to Kafka topics (needs Spark's Kafka connector).

Kafka sinks deliver at least once: after a failure the last micro-batch is
written again. Counts are keyed by article and window, so a consumer that
keeps the newest record per key (see
:func:`clickpulse.operators.published.current_counts`) sees each count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickpulse.operators.export import event_records, with_count_value
from clickpulse.operators.sends import split_by_size
from clickpulse.sinks.files import write_table


def count_records(counts: DataFrame) -> DataFrame:
    """Output-topic records of window counts: the JSON value only, no key."""
    return with_count_value(counts).select("value")


def write_count_stream(counts: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Stream closed-window counts to ``topic``; start it with ``.start()``."""
    return (count_records(counts).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def publish_counts(counts: DataFrame, servers: str, topic: str) -> None:
    """Write the closed counts of one micro-batch to ``topic``."""
    (count_records(counts).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_events(events: DataFrame, servers: str, topic: str, refused_path: str, most_bytes: int = 1_000_000) -> None:
    """Write click events to the event topic, keyed by article id.

    Events without an article are skipped. Records larger than the topic takes
    (``most_bytes``) are listed with their error at ``refused_path`` and the
    others go out; any other failure fails the task, which Spark retries.
    """
    sendable, refused = split_by_size(event_records(events).withColumnRenamed("key", "msg_key"), most_bytes)
    write_table(refused, refused_path)
    (sendable.select(F.col("msg_key").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_event_stream(events: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Stream click events to the event topic, keyed by article id (events
    without an article are skipped); start it with ``.start()``."""
    return (event_records(events).select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append"))
