"""Tables that a stream of topic records keeps current, batch by batch."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import WINDOW_MS, window_start
from clickpulse.operators import decode
from clickpulse.operators.consumed import RANGES, consumed_ranges, not_consumed
from clickpulse.operators.topic import distinct_records
from clickpulse.sinks.stored import StoredTable

_COUNTS = "articleId string, windowStart long, count long, last_seq long"


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("articleId", "windowStart").agg(
        F.sum("count").alias("count"), F.max("last_seq").alias("last_seq"))


class LiveCounts:
    """``foreachBatch`` target that keeps click counts per article and window at ``path``.

    Each batch adds partial counts and the offsets it read, in one change of the
    table. Records at offsets the table already has count nothing, so a batch
    that is repeated, a restart and a topic read again leave it as it is. No
    click is late: the table shows open windows and corrects closed ones.
    """

    def __init__(self, path: str, size_ms: int = WINDOW_MS):
        self.path, self.size_ms, self.table = path, size_ms, None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table = self.table or StoredTable(batch.sparkSession, self.path)
        state = table.state()
        known = table.read(state.get("offsets", []), RANGES)
        clicks = decode.classify_clicks(batch.select("ingest_seq", "topic", "kafka_partition", "kafka_offset", "value")).select(
            "ingest_seq", "topic", "kafka_partition", "kafka_offset", "reason", "articleId", "eventTime").persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            new = not_consumed(distinct_records(clicks, ("reason", "articleId", "eventTime")), known)
            counts = new.where("reason is null").groupBy(
                "articleId", window_start("eventTime", self.size_ms).alias("windowStart")).agg(
                F.count(F.lit(1)).alias("count"), F.max("first_seq").alias("last_seq"))
            entries = state.get("counts", []) + table.add(counts)
            offsets = table.add(consumed_ranges(clicks, known))
        finally:
            clicks.unpersist()
        table.switch({"counts": table.merged(entries, _COUNTS, _added_up), "offsets": offsets})


def read_live_counts(spark: SparkSession, path: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """The current counts: ``articleId, windowStart, windowEnd, count, last_seq``."""
    table = StoredTable(spark, path)
    return _added_up(table.read(table.state().get("counts", []), _COUNTS)).select(
        "articleId", "windowStart", (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowEnd"), "count", "last_seq")


_CLICKS = ("ingest_seq long, kafka_partition int, kafka_offset long, articleId string, action string, eventTime long, "
           "broker_time timestamp")


class LandedClicks:
    """``foreachBatch`` target that lands accepted clicks in a table at ``path`` and keeps it usable.

    After each batch small folders are merged and clicks at least ``keep_ms``
    older than the newest, by broker time, are deleted. A batch that is
    repeated after a failure is landed once.
    """

    def __init__(self, path: str, keep_ms: int):
        self.path, self.keep_ms, self.table = path, keep_ms, None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table = self.table or StoredTable(batch.sparkSession, self.path)
        state = table.state()
        if batch_id <= state.get("batch", -1):
            return
        clicks = decode.accepted_clicks(decode.classify_clicks(batch)).select(*(c.split()[0] for c in _CLICKS.split(", ")))
        entries = state.get("clicks", []) + table.add(clicks, **_broker_times())
        table.switch({"clicks": kept_clicks(table, entries, self.keep_ms), "batch": batch_id})


def _broker_times() -> dict:
    at = F.unix_micros("broker_time")
    return {"oldest": F.min(at), "newest": F.max(at)}


def kept_clicks(table: StoredTable, entries: list[dict], keep_ms: int) -> list[dict]:
    """``entries`` without expired clicks, small ones merged.

    Folders whose clicks have all expired are dropped unread; only those with
    clicks on both sides of the limit are written anew.
    """
    limit = max((e["newest"] for e in entries), default=0) - keep_ms * 1000
    out = []
    for entry in entries:
        if entry["oldest"] > limit:
            out.append(entry)
        elif entry["newest"] > limit:
            rows = table.read([entry], _CLICKS).where(F.unix_micros("broker_time") > F.lit(limit))
            out += table.add(rows, **_broker_times())
    return table.merged(out, _CLICKS, **_broker_times())


def read_landed_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The clicks of the table that :class:`LandedClicks` keeps."""
    table = StoredTable(spark, path)
    return table.read(table.state().get("clicks", []), _CLICKS)
