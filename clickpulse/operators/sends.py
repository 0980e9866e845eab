"""What the producers' journal of sends tells about the input topic: clicks that
never arrived, wrong clocks and where delays come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import WINDOW_MS, epoch_ms, window_start
from clickpulse.operators.topic import RECORD_KEY, distinct_records


def lost_clicks(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Records to publish again: ``msg_key, value, copies, first_sent_at``.

    A click is unconfirmed when no attempt to send it was acknowledged. It may
    have arrived all the same, as a record that no attempt claims; those are set
    off against each other per key and payload.
    """
    clicks = sends.groupBy("click_no").agg(
        F.max("kafka_offset").alias("_offset"), F.min("sent_at").alias("sent_at"),
        F.min_by(F.struct("msg_key", "value"), "send_id").alias("_first")).where("_offset is null")
    claimed = sends.where("kafka_offset is not null").select(*RECORD_KEY)
    # Payloads are read only for the few records without a claim.
    unclaimed = messages.groupBy(*RECORD_KEY).agg(F.min("ingest_seq").alias("ingest_seq")).join(claimed, RECORD_KEY, "left_anti")
    arrived = messages.join(unclaimed.select("ingest_seq"), "ingest_seq", "left_semi")
    both = clicks.select("_first.msg_key", "_first.value", "sent_at", F.lit(1).alias("_n")).union(
        arrived.select("msg_key", "value", F.lit(None).cast("timestamp"), F.lit(-1)))
    return both.groupBy("msg_key", "value").agg(F.sum("_n").alias("copies"), F.min("sent_at").alias("first_sent_at")).where("copies > 0")


def split_by_size(records: DataFrame, most_bytes: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Records that a topic takes, and those it would refuse as too large, with ``error``.

    One refused record would fail the whole write, so they are set aside before it.
    """
    size = F.coalesce(F.octet_length("msg_key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    error = F.format_string("record of %d bytes is larger than %d", size, F.lit(most_bytes))
    return records.where(size <= most_bytes), records.where(size > most_bytes).withColumn("error", error)


def clock_errors(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Bounds of each producer's clock error in ms (its clock minus the broker's).

    The broker appends a record after it was sent and before that was
    acknowledged. ``clock_ms`` is the error nearest 0 that fits all receipts, and
    null where none does: the clock was changed meanwhile.
    """
    times = distinct_records(messages, ("broker_time",)).select(*RECORD_KEY, epoch_ms("broker_time").alias("_broker"))
    bounds = sends.where("acked_at is not null").join(times, RECORD_KEY).groupBy("producer").agg(
        F.count(F.lit(1)).alias("receipts"), F.max(epoch_ms("sent_at") - F.col("_broker")).alias("low_ms"),
        F.min(epoch_ms("acked_at") - F.col("_broker")).alias("high_ms"))
    nearest = F.least(F.greatest(F.lit(0).cast("long"), F.col("low_ms")), F.col("high_ms"))
    return bounds.withColumn("clock_ms", F.when(F.col("low_ms") <= F.col("high_ms"), nearest))


def with_send(records: DataFrame, sends: DataFrame, clocks: DataFrame, how: str) -> DataFrame:
    """Add the producer, its clock error and the send time of each record's first attempt (``_sent``)."""
    first = sends.where("kafka_offset is not null").groupBy(*RECORD_KEY).agg(
        F.min_by(F.struct("producer", "sent_at"), "send_id").alias("_send")).select(
        *RECORD_KEY, "_send.producer", epoch_ms("_send.sent_at").alias("_sent"))
    return records.join(first, RECORD_KEY, how).join(clocks.select("producer", "clock_ms"), "producer", "left")


def delay_split(records: DataFrame, sends: DataFrame, clocks: DataFrame) -> DataFrame:
    """The gap between event and broker time of each accepted record, split into
    waiting at the producer, delivery and the error of the producer's clock."""
    broker = epoch_ms("broker_time")
    return with_send(records, sends, clocks, "inner").select(
        F.col("first_seq").alias("ingest_seq"), "producer", "eventTime", (broker - F.col("eventTime")).alias("gap_ms"),
        (F.col("_sent") - F.col("eventTime")).alias("waited_ms"), "clock_ms",
        (broker - F.col("_sent") + F.col("clock_ms")).alias("delivery_ms"))


def corrected_counts(records: DataFrame, sends: DataFrame, clocks: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Clicks per article and window by the broker's clock; ``moved`` of them have an event time in another window."""
    true_time = F.col("eventTime") - F.coalesce("clock_ms", F.lit(0))
    start = window_start(true_time, size_ms)
    return with_send(records, sends, clocks, "left").groupBy("articleId", start.alias("windowStart")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(start != window_start("eventTime", size_ms)).alias("moved")).select(
        "articleId", "windowStart", (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowEnd"), "count", "moved")
