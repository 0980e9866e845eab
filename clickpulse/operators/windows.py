"""Valid click events, their tumbling windows and counts per key and window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import WINDOW_MS, in_timestamp_range, window_start


def valid_condition(article: str = "articleId", action: str = "action",
                    event_time: str = "eventTime") -> Column:
    """A click counts when it has an article and a windowable time, and its
    action is missing or exactly ``CLICK``.

    Each conjunct is a simple comparison, so Parquet scans receive it as
    pushed filters.
    """
    return (
        F.col(article).isNotNull()
        & F.col(event_time).isNotNull()
        & (F.col(action).isNull() | (F.col(action) == F.lit("CLICK")))
        & in_timestamp_range(event_time)
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Rows of a typed event table that the counting job counts."""
    return events.where(valid_condition())


def with_window(df: DataFrame, size_ms: int = WINDOW_MS, event_time: str = "eventTime") -> DataFrame:
    """Add ``windowStart`` and ``windowEnd`` (epoch ms) of the tumbling window."""
    return df.withColumn("windowStart", window_start(event_time, size_ms)).withColumn(
        "windowEnd", F.col("windowStart") + F.lit(size_ms).cast("long")
    )


def assign_windows(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Each valid event with its event timestamp and window bounds."""
    v = valid_events(events)
    return with_window(
        v.select("seq", "articleId", "eventTime",
                 F.timestamp_millis("eventTime").alias("event_ts")),
        size_ms,
    )


def window_counts(events: DataFrame, key: str | list[str] = "articleId", size_ms: int = WINDOW_MS,
                  count_col: str = "count") -> DataFrame:
    """Count rows per ``key`` (one column or several) and tumbling window;
    only groups with rows appear.

    The input must already hold only the rows to count. The aggregation is a
    partial count before the shuffle and a final count after it, so a hot key
    sends one partial row per task and window, not its events.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = (
        events.select(*keys, window_start("eventTime", size_ms).alias("windowStart"))
        .groupBy(*keys, "windowStart")
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    return grouped.select(
        *keys,
        count_col,
        "windowStart",
        (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowEnd"),
    )


def article_window_counts(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Valid clicks per article and window: the job's result over an archive."""
    return window_counts(valid_events(events).select("articleId", "eventTime"), "articleId", size_ms)


def article_totals(events: DataFrame) -> DataFrame:
    """Valid clicks per article over the whole archive, with first and last time."""
    return (
        valid_events(events)
        .groupBy("articleId")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min("eventTime").alias("first_ms"),
            F.max("eventTime").alias("last_ms"),
        )
    )


def window_totals(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Valid clicks per window across articles, with the distinct articles clicked.

    Spark plans the distinct count as a second grouping on (window, article),
    so no task gathers a window's raw events.
    """
    return (
        valid_events(events)
        .select("articleId", window_start("eventTime", size_ms).alias("windowStart"))
        .groupBy("windowStart")
        .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("articleId").alias("articles"))
        .select(
            "windowStart",
            (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowEnd"),
            "clicks",
            "articles",
        )
    )


def partition_watermarks(events: DataFrame, partition: str = "source_partition") -> DataFrame:
    """Per source partition: its watermark (largest valid time), events, and
    how far it trails the fastest partition."""
    per = valid_events(events).groupBy(partition).agg(
        F.max("eventTime").alias("max_event_time"), F.count(F.lit(1)).alias("events")
    )
    fastest = per.agg(F.max("max_event_time")).scalar()
    return per.select(partition, "max_event_time", "events",
                      (fastest - F.col("max_event_time")).alias("trail_ms"))


def min_watermark_closed_counts(events: DataFrame, partition: str = "source_partition",
                                size_ms: int = WINDOW_MS) -> DataFrame:
    """Window counts a stream closes by the end when its watermark is the
    smallest per-partition watermark. The bound is computed first as a scalar
    subquery, so windows past it are filtered out before the shuffle."""
    v = valid_events(events)
    bound = v.groupBy(partition).agg(F.max("eventTime").alias("m")).agg(F.min("m")).scalar()
    closed = v.where(window_start("eventTime", size_ms) + F.lit(size_ms).cast("long") <= bound)
    return window_counts(closed.select("articleId", "eventTime"), "articleId", size_ms)


def dedupe_copies(df: DataFrame) -> DataFrame:
    """Keep one row of each group of exact copies (rows equal in every column).

    For a table whose rows sharing a key are promised to be copies, this is
    one row per key. Grouping on all columns needs no aggregation buffer,
    so Spark runs it as a hash aggregate that drops copies within each task
    before the shuffle."""
    return df.distinct()


def hot_article_share(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window: valid clicks, the most-clicked article (ties to the
    smallest id), its clicks and its share. Article counts are partial
    aggregates before the shuffle, and the top article is an ordinary
    ``min`` over (minus count, article), so no task collects a window's
    articles."""
    per_article = window_counts(valid_events(events).select("articleId", "eventTime"),
                                size_ms=size_ms)
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("articleId")))
    return per_article.groupBy("windowStart", "windowEnd").agg(
        F.sum("count").cast("long").alias("clicks"), top.alias("_top")
    ).select(
        "windowStart", "windowEnd", "clicks",
        F.col("_top.articleId").alias("top_article"),
        (-F.col("_top.neg")).alias("top_clicks"),
        ((-F.col("_top.neg")).cast("double") / F.col("clicks").cast("double")).alias("top_share"),
    )


def idle_partition_windows(events: DataFrame, partition: str = "source_partition",
                           size_ms: int = WINDOW_MS) -> DataFrame:
    """Windows that a minimum-over-partitions watermark still holds open at the
    end of the input although the fastest partition has passed them.

    A partition's watermark is its largest valid event time. With one shared
    watermark a window closes once any partition passes its end; with the
    minimum over partitions it waits for the slowest, so a partition that
    falls silent holds every later window open. Per held window: its clicks,
    how many partitions are still below its end (``lagging_partitions``),
    the slowest partition and its watermark, and ``wait_ms``, how far the
    fastest partition has run past the window's end while the window waits.

    The per-partition watermarks (one row per topic partition, a bound set
    by the topic, not the data) enter as one scalar subquery holding the
    bounds, the slowest partition and the sorted watermarks each window
    counts against. Windows outside the held range are filtered before the
    count's shuffle.
    """
    v = valid_events(events)
    per = v.groupBy(partition).agg(F.max("eventTime").alias("_wm"))
    marks = per.agg(F.struct(
        F.max("_wm").alias("fastest"),
        F.min(F.struct(F.col("_wm").alias("wm"), F.col(partition).alias("p"))).alias("slowest"),
        F.array_sort(F.collect_list("_wm")).alias("sorted"),
    )).scalar()
    fastest, slowest = marks.getField("fastest"), marks.getField("slowest")
    end = window_start("eventTime", size_ms) + F.lit(size_ms).cast("long")
    held = v.where((end > slowest.getField("wm")) & (end <= fastest))
    counts = window_counts(held.select("eventTime"), key=[], size_ms=size_ms,
                           count_col="clicks")
    w_end = F.col("windowEnd")
    # A subquery may not sit inside a lambda, so the sorted watermarks are a
    # column first.
    with_marks = counts.select("*", marks.getField("sorted").alias("_marks"))
    return with_marks.select(
        "windowStart", "windowEnd", "clicks",
        F.size(F.filter("_marks", lambda m: m < w_end)).alias("lagging_partitions"),
        slowest.getField("p").alias("slowest_partition"),
        slowest.getField("wm").alias("slowest_watermark"),
        (fastest - w_end).alias("wait_ms"),
    )


def top_articles(events: DataFrame, k: int = 3, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window, the ``k`` most-clicked articles with their rank (1 is the
    most clicked; equal counts rank by article id) and share of the window's
    clicks.

    The rank is a ``row_number`` kept at ``<= k``, which Spark plans as a
    window group limit: each task keeps only its top ``k`` per window before
    the shuffle, so a window with many articles never gathers them all in
    one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    per_article = window_counts(valid_events(events).select("articleId", "eventTime"),
                                size_ms=size_ms)
    by_count = Window.partitionBy("windowStart").orderBy(F.col("count").desc(), F.col("articleId"))
    totals = per_article.groupBy("windowStart").agg(F.sum("count").cast("long").alias("_clicks"))
    ranked = (per_article.withColumn("rank", F.row_number().over(by_count))
              .where(F.col("rank") <= F.lit(k)))
    return ranked.join(totals, "windowStart").select(
        "windowStart", "windowEnd", "rank", "articleId", "count",
        (F.col("count").cast("double") / F.col("_clicks").cast("double")).alias("share"),
    )


def window_count_changes(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per article and window with clicks: the count, the article's count in
    the window just before (0 when it had none) and the change, to spot
    surges.

    The previous count is an equi-join of the window counts with themselves
    shifted by one window, not a per-article ordered scan, so the hot
    article's windows spread over all tasks like any other key.
    """
    counts = window_counts(valid_events(events).select("articleId", "eventTime"),
                           size_ms=size_ms)
    before = counts.select(
        "articleId",
        (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowStart"),
        F.col("count").alias("previous"),
    )
    joined = counts.join(before, ["articleId", "windowStart"], "left")
    previous = F.coalesce(F.col("previous"), F.lit(0).cast("long"))
    return joined.select(
        "articleId", "windowStart", "windowEnd", "count",
        previous.alias("previous"), (F.col("count") - previous).alias("change"),
    )


def partition_silences(events: DataFrame, partition: str = "source_partition",
                       size_ms: int = WINDOW_MS) -> DataFrame:
    """Per source partition, each run of empty windows between two windows
    with valid clicks: where it starts and ends and how many windows it
    spans. A partition that goes quiet holds a minimum watermark back for
    as long as the run lasts.

    Events are first reduced to one row per (partition, window) with clicks,
    partial before the shuffle; the ordered scan then runs per partition over
    those rows only, one per window, so its size is set by the time span,
    not by the clicks.
    """
    active = (valid_events(events)
              .select(partition, window_start("eventTime", size_ms).alias("windowStart"))
              .distinct())
    by_time = Window.partitionBy(partition).orderBy("windowStart")
    size = F.lit(size_ms).cast("long")
    gaps = active.select(
        partition,
        (F.lag("windowStart").over(by_time) + size).alias("silentFrom"),
        F.col("windowStart").alias("silentTo"),
    )
    return gaps.where(F.col("silentTo") > F.col("silentFrom")).select(
        partition, "silentFrom", "silentTo",
        ((F.col("silentTo") - F.col("silentFrom")) / size).cast("long").alias("windows"),
    )
