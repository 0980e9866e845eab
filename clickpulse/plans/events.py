"""Jobs over the archived typed click events (``click_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import arrival, export, windows
from clickpulse.session import new_work_dir
from clickpulse.sinks.files import write_table
from clickpulse.sources.tables import click_events


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid click event with its 5-second window bounds."""
    return windows.assign_windows(click_events(spark, folder))


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per article in 5-second tumbling windows over the archive."""
    return windows.article_window_counts(click_events(spark, folder))


def minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per article in one-minute tumbling windows."""
    return windows.article_window_counts(click_events(spark, folder), size_ms=60000)


def partition_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per source partition in 5-second windows."""
    v = windows.valid_events(click_events(spark, folder)).select("source_partition", "eventTime")
    return windows.window_counts(v, key="source_partition")


def article_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per article over the archive, with first and last click time."""
    return windows.article_totals(click_events(spark, folder))


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks and distinct articles per 5-second window."""
    return windows.window_totals(click_events(spark, folder))


def count_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """5-second article counts as compact JSON records."""
    return export.count_json_records(windows.article_window_counts(click_events(spark, folder)))


def count_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """5-second article counts in the count record's text form."""
    return export.count_text_lines(windows.article_window_counts(click_events(spark, folder)))


def click_event_producer(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """Publish archived click events as keyed event-topic records (key: the
    article id; value: the event JSON with nulls written out). Events without
    an article are skipped.

    The records go to ``topic_path``, a folder standing in for the topic
    (default: a fresh folder below the session's checkpoint root), and are
    returned from there; :func:`clickpulse.sinks.kafka.publish_events` sends
    the same records to a Kafka topic.
    """
    topic_path = topic_path or new_work_dir(spark, "event-topic")
    write_table(export.event_records(click_events(spark, folder)), topic_path)
    return spark.read.parquet(topic_path)


def dedupe_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with the landing job's duplicate copies removed: rows
    sharing a ``seq`` are copies of one event, so one row per ``seq`` remains."""
    return windows.dedupe_copies(click_events(spark, folder))


def partition_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each source partition's watermark and how far it trails the fastest."""
    return windows.partition_watermarks(click_events(spark, folder))


def min_watermark_closed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the windows a minimum-over-partitions watermark has closed."""
    return windows.min_watermark_closed_counts(click_events(spark, folder))


def backfill_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Archived valid events the zero-delay lateness rule keeps."""
    return arrival.backfill_late_drop(click_events(spark, folder))


def arrival_disorder_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event classified by arrival order."""
    return arrival.arrival_disorder_classes(click_events(spark, folder))


def late_count_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Per article and window, the events the zero-delay rule drops."""
    return arrival.late_count_corrections(click_events(spark, folder))


def delayed_window_counts(spark: SparkSession, folder: str, delay_ms: int = 10000) -> DataFrame:
    """On-time window counts when the watermark trails by ``delay_ms``."""
    return arrival.delayed_window_counts(click_events(spark, folder), delay_ms=delay_ms)


def hot_article_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second window, the share of valid clicks the top article takes."""
    return windows.hot_article_share(click_events(spark, folder))


def late_clicks_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per source partition, the valid clicks the zero-delay rule makes late."""
    return arrival.late_clicks_by_partition(click_events(spark, folder))


def idle_partition_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the slowest partition's watermark holds open at the end of the
    archive although the fastest partition has passed them."""
    return windows.idle_partition_windows(click_events(spark, folder))


def top_articles_per_window(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per 5-second window, the ``k`` most-clicked articles and their shares."""
    return windows.top_articles(click_events(spark, folder), k=k)


def window_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's 5-second count beside its count in the window before."""
    return windows.window_count_changes(click_events(spark, folder))


def window_close_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How many arrivals pass between the first and the last source partition
    passing each window's end, which a minimum over partitions waits for."""
    events = click_events(spark, folder)
    path = new_work_dir(spark, "first-arrivals")
    write_table(arrival.first_arrivals(events), path)
    return arrival.window_close_delay(spark.read.parquet(path), windows.valid_events(events))


def partition_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of 5-second windows in which a source partition carried no valid click."""
    return windows.partition_silences(click_events(spark, folder))


def watermark_delay_choice(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest watermark delay for each allowed share of late clicks."""
    return arrival.watermark_delay_choice(click_events(spark, folder))
