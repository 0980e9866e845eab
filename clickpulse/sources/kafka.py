"""Kafka topics as DataFrames (Spark's Kafka connector must be on the classpath).

The counting job reads one topic from its latest offsets and uses only the
record value; records are decoded by
:func:`clickpulse.operators.decode.classify_clicks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest",
                  group_id_prefix: str | None = None, max_offsets_per_trigger: int | None = None,
                  starting_timestamp_ms: int | None = None) -> dict:
    """Reader options for one topic: brokers, subscription, where a fresh
    start begins (the latest offsets, or the first record appended at or
    after ``starting_timestamp_ms``), and an optional bound on records per
    micro-batch. Records lost to retention fail the query (Spark's default)
    rather than being skipped."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(starting_timestamp_ms)
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_click_topic(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest", **options) -> DataFrame:
    """The click topic as a stream in the archive's shape: topic coordinates,
    key, raw value and broker time. A fresh start reads from the latest
    offsets; a restart resumes from its checkpoint."""
    raw = (spark.readStream.format("kafka")
           .options(**kafka_options(servers, topic, starting_offsets, **options)).load())
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value"), F.col("timestamp").alias("broker_time"),
    )
