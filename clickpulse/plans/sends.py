"""Jobs over the producers' journal of sends (``producer_sends``) and the topic they sent to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import decode, sends
from clickpulse.operators.topic import distinct_records
from clickpulse.session import new_work_dir
from clickpulse.sinks.files import write_table
from clickpulse.sources.tables import click_messages, producer_sends


def lost_click_resend(spark: SparkSession, folder: str, topic_path: str | None = None, refused_path: str | None = None) -> DataFrame:
    """Find the clicks that never reached the topic and publish them again.

    Each missing record is written as often as it is missing to ``topic_path``,
    a folder that stands for the topic. Records too large for a topic go to
    ``refused_path`` with the error; the others still go out. Returns what was
    missing.
    """
    missing = new_work_dir(spark, "lost-clicks")
    write_table(sends.lost_clicks(producer_sends(spark, folder), click_messages(spark, folder)), missing)
    lost = spark.read.parquet(missing)
    sendable, refused = sends.split_by_size(lost)
    write_table(refused, refused_path or new_work_dir(spark, "refused-clicks"))
    again = sendable.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    write_table(again.select(F.col("msg_key").alias("key"), "value"), topic_path or new_work_dir(spark, "resent-clicks"))
    return lost


def producer_clock_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far each producer's clock runs ahead of the broker's or behind it."""
    return sends.clock_errors(producer_sends(spark, folder), click_messages(spark, folder))


def _accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record once, where its first archived copy decodes. Only decoded fields are shuffled."""
    decoded = decode.classify_clicks(click_messages(spark, folder))
    return distinct_records(decoded, ("reason", "articleId", "eventTime", "broker_time")).where("reason is null")


def click_delay_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's way to the broker: waiting at the producer, delivery, and clock error."""
    return sends.delay_split(_accepted_records(spark, folder), producer_sends(spark, folder), producer_clock_errors(spark, folder))


def clock_corrected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per article and 5-second window with each producer's clock error taken out."""
    return sends.corrected_counts(
        _accepted_records(spark, folder), producer_sends(spark, folder), producer_clock_errors(spark, folder))
