"""Jobs over the archived input topic (``click_messages``) and its commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickpulse import schemas
from clickpulse.operators import decode, export, lag, profile, topic, windows
from clickpulse.session import checkpoint_root, new_work_dir
from clickpulse.sinks.files import write_lines, write_table
from clickpulse.sinks.streams import read_output
from clickpulse.sources.tables import click_messages, offset_commits

COUNTING_GROUP = "click-window-counter"

TYPED_COLUMNS = ["ingest_seq", "kafka_partition", "kafka_offset", "articleId", "action", "eventTime"]


def classify_click_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw click message with its rejection reason (null when it decodes)."""
    return decode.click_reasons(click_messages(spark, folder)).select("ingest_seq", "reason")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click messages per rejection reason, ``accepted`` included."""
    return decode.reason_counts(decode.click_reasons(click_messages(spark, folder)))


def accepted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted click messages with their topic columns and typed fields."""
    return decode.accepted_clicks(decode.classify_clicks(click_messages(spark, folder)))


def write_decoded(spark: SparkSession, folder: str, path: str) -> None:
    """Parse every archived click record once and write the decoded table to
    ``path``, partitioned by ``outcome``: ``outcome=accepted`` is the typed
    table, ``outcome=rejected`` the quarantine (raw record and reason)."""
    decoded = decode.with_outcome(decode.classify_clicks(click_messages(spark, folder)))
    decoded.write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_decoded_part(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One part of a decoded table (``accepted`` or ``rejected``)."""
    return spark.read.parquet(path).where(F.col("outcome") == F.lit(outcome)).drop("outcome")


def decode_click_messages(spark: SparkSession, folder: str, decoded_path: str | None = None) -> DataFrame:
    """Decode the archived topic into a typed table of accepted events and a
    quarantine of rejected messages with their reasons (the two parts of the
    decoded table at ``decoded_path``), and return the typed table.

    ``decoded_path`` defaults to a fresh folder below the session's
    checkpoint root.
    """
    decoded_path = decoded_path or new_work_dir(spark, "decoded-clicks")
    write_decoded(spark, folder, decoded_path)
    return read_decoded_part(spark, decoded_path, decode.ACCEPTED).select(*TYPED_COLUMNS)


def backfill_counts(accepted: DataFrame) -> DataFrame:
    """Counts of accepted clicks per article and window, with the JSON record."""
    counts = windows.window_counts(accepted.select("articleId", "eventTime"))
    return export.with_count_value(counts)


def click_counts_backfill(spark: SparkSession, folder: str, output_path: str | None = None,
                          decoded_path: str | None = None) -> DataFrame:
    """The counting job in batch over the archived topic.

    Records are decoded once into a decoded table (typed clicks and the
    quarantine of rejected records with reasons); every accepted click is
    counted per article and 5-second window and all windows are emitted, as
    a bounded input has no late clicks. Count JSON lines go to
    ``output_path``; the result is read back from them.
    """
    output_path = output_path or new_work_dir(spark, "click-counts")
    decoded_path = decoded_path or new_work_dir(spark, "decoded-clicks")
    write_decoded(spark, folder, decoded_path)
    accepted = read_decoded_part(spark, decoded_path, decode.ACCEPTED)
    write_lines(backfill_counts(accepted), "value", output_path)
    return read_count_lines(spark, output_path)


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read count JSON lines back into typed columns beside the line itself."""
    lines = read_output(spark, path, StructType([StructField("value", StringType())]),
                        fmt="text").withColumnRenamed("value", "line")
    parsed = F.from_json("line", schemas.COUNT)
    return lines.select(
        parsed.getField("articleId").alias("articleId"),
        parsed.getField("count").alias("count"),
        parsed.getField("windowStart").alias("windowStart"),
        parsed.getField("windowEnd").alias("windowEnd"),
        F.col("line").alias("value"),
    )


def read_input_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The archived topic once per record, with its copies collapsed."""
    return topic.distinct_records(click_messages(spark, folder))


def future_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages stamped later than the broker appended them."""
    return topic.future_event_times(accepted_messages(spark, folder))


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages whose record key is not their article id."""
    return topic.key_payload_mismatch(accepted_messages(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic partition and the article key that dominates each."""
    return topic.partition_load(topic.distinct_records(click_messages(spark, folder), ("msg_key",)))


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads a producer wrote more than once at different offsets."""
    return topic.retry_duplicates(topic.distinct_records(click_messages(spark, folder), ("msg_key", "value")))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group's committed position trails each partition."""
    return topic.consumer_lag(offset_commits(spark, folder), click_messages(spark, folder))


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group trailed its partition at every commit."""
    checkpoint_root(spark)
    return lag.consumer_lag_history(offset_commits(spark, folder), click_messages(spark, folder))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that well-formed click payloads carry, with their types, to see
    new or changed ones before they break the count."""
    reasons = decode.click_reasons(click_messages(spark, folder))
    well_formed = F.col("reason").isNull() | ~F.col("reason").isin("null_payload", "malformed")
    return profile.field_profile(reasons.where(well_formed))


def rekeyed_topic(spark: SparkSession, folder: str, partitions: int = 16, topic_path: str | None = None,
                  refused_path: str | None = None) -> DataFrame:
    """Rewrite the topic so that every record is keyed and placed by its article.

    The new topic is a folder per partition below ``topic_path``, its records in
    order of their offsets; undecodable records go to ``refused_path`` with their reason.
    """
    topic_path = topic_path or new_work_dir(spark, "rekeyed-topic")
    records = decode.classify_clicks(topic.distinct_records(click_messages(spark, folder), ("value",)))
    write_table(decode.rejected(records).select(*topic.RECORD_KEY, "value", "reason"),
                refused_path or new_work_dir(spark, "not-rekeyed"))
    placed = topic.rekeyed(decode.accepted_clicks(records), partitions)
    (placed.repartitionByRange("new_partition", "new_offset").sortWithinPartitions("new_partition", "new_offset")
     .write.partitionBy("new_partition").parquet(topic_path))
    return spark.read.parquet(topic_path).select(
        *topic.RECORD_KEY, "new_key", "value", "new_partition", "new_offset")


def offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group backwards in a partition."""
    return topic.offset_rewinds(offset_commits(spark, folder))


def resume_from_commits(spark: SparkSession, folder: str, group: str = COUNTING_GROUP) -> DataFrame:
    """5-second counts of the records the counting group reads again after a
    stop without state, from its last committed offsets."""
    unread = topic.records_from_commits(click_messages(spark, folder), offset_commits(spark, folder), group)
    again = topic.distinct_records(unread, ("value",))
    accepted = decode.accepted_clicks(decode.classify_clicks(again))
    return windows.window_counts(accepted.select("articleId", "eventTime"))


def retry_inflated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per article and 5-second window, how many clicks producer retries add
    to the count: accepted topic records against their distinct payloads."""
    records = topic.distinct_records(click_messages(spark, folder))
    accepted = decode.accepted_clicks(decode.classify_clicks(records))
    return topic.retry_inflated_counts(accepted)
