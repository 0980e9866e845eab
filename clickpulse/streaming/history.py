"""Published counts kept for long: recent windows as they are, older ones by the minute.

The table has two parts that always change together. ``recent`` holds the
newest count per job, article and 5-second window. Once a minute is old
enough, its windows move to ``minutes`` as one row with their sum. Beside the
sum lie the counts it was made of, which only the writer reads: when a later
record replaces one of them, the difference is added to the minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import WINDOW_MS, window_start
from clickpulse.operators import decode
from clickpulse.sinks.stored import Entry, StoredTable

MINUTE_MS = 60_000

_PART = "windowStart long, producer_job string, updated_at timestamp, source_seq long, count long"
_PART_COLUMNS = [c.split()[0] for c in _PART.split(", ")]
_RECENT = f"articleId string, {_PART}"
_MINUTES = ("articleId string, minute long, count long, windows long, parts array<struct<"
            + ", ".join(c.replace(" ", ": ") for c in _PART.split(", ")) + ">>")
_KEY = ["articleId", "windowStart", "producer_job"]


def _order() -> Column:
    """What makes one record of a window newer than another."""
    return F.struct("updated_at", "source_seq")


def _newest(rows: DataFrame) -> DataFrame:
    """The newest count per article, window and job."""
    newest = F.max_by(F.struct("updated_at", "source_seq", "count"), _order())
    return rows.groupBy(*_KEY).agg(newest.alias("_n")).select(*_KEY, "_n.*").select("articleId", *_PART_COLUMNS)


def window_records(records: DataFrame) -> DataFrame:
    """The newest count per article, 5-second window and job among topic records.

    Records that do not decode are left out, and so are windows of another
    length or that start off the 5-second grid.
    """
    counts = decode.classify_counts(records).where(
        F.col("reason").isNull() & (F.try_subtract("windowEnd", "windowStart") == F.lit(WINDOW_MS))
        & (F.pmod("windowStart", F.lit(WINDOW_MS)) == 0))
    return _newest(counts.select("articleId", "windowStart", "producer_job", F.col("broker_time").alias("updated_at"),
                                 F.col("ingest_seq").alias("source_seq"), "count"))


def _minute() -> Column:
    return window_start("windowStart", MINUTE_MS)


def minute_changes(closed: DataFrame, known: DataFrame) -> DataFrame:
    """What the window counts ``closed`` add to the minutes that ``known`` already holds.

    A count that is no newer than the known one of its job and window adds
    nothing. A minute has at most twelve windows, so a group holds twelve
    counts per job.
    """
    touched = closed.select("articleId", _minute().alias("minute")).distinct()
    parts = known.join(touched, ["articleId", "minute"], "left_semi").select("articleId", F.inline("parts"))
    both = closed.withColumn("_new", F.lit(True)).unionByName(parts.withColumn("_new", F.lit(False)))
    value = F.struct("updated_at", "source_seq", "count")
    per_window = both.groupBy(*_KEY).agg(
        F.max_by(value, F.when(~F.col("_new"), _order())).alias("_old"),
        F.max_by(value, F.when(F.col("_new"), _order())).alias("_now"))
    order = {c: F.struct(F.col(f"{c}.updated_at"), F.col(f"{c}.source_seq")) for c in ("_old", "_now")}
    newer = F.col("_now").isNotNull() & (F.col("_old").isNull() | (order["_now"] > order["_old"]))
    part = F.struct("windowStart", "producer_job", "_now.updated_at", "_now.source_seq", "_now.count")
    added = F.when(newer, F.col("_now.count") - F.coalesce("_old.count", F.lit(0)))
    windows = F.size(F.collect_set("windowStart")) - F.size(F.collect_set(F.when(F.col("_old").isNotNull(), F.col("windowStart"))))
    return per_window.groupBy("articleId", _minute().alias("minute")).agg(
        F.sum(added).alias("count"), windows.cast("long").alias("windows"),
        F.collect_list(F.when(newer, part)).alias("parts")).where(F.size("parts") > 0)


def _added_up(minutes: DataFrame) -> DataFrame:
    """One row per article and minute, with the newest part per window and job."""
    rows = minutes.groupBy("articleId", "minute").agg(
        F.sum("count").alias("count"), F.sum("windows").alias("windows"),
        F.array_sort(F.flatten(F.collect_list("parts"))).alias("parts"))

    def last_of_its_key(part: Column, at: Column) -> Column:
        after = F.get("parts", at + 1)
        return ~(part["windowStart"].eqNullSafe(after["windowStart"]) & part["producer_job"].eqNullSafe(after["producer_job"]))

    return rows.withColumn("parts", F.filter("parts", last_of_its_key))


class CountHistory:
    """``foreachBatch`` target that keeps published counts in a table at ``path``.

    A minute is old once it ends ``keep_ms`` or more before the end of the last
    window. The table depends only on the records it was given, not on their
    order, batches or repeats.
    """

    def __init__(self, path: str, keep_ms: int = 600_000):
        self.path, self.keep_ms, self.table = path, keep_ms, None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table = self.table or StoredTable(batch.sparkSession, self.path)
        state = table.state()
        new = table.add(window_records(batch), oldest=F.min("windowStart"), newest=F.max("windowStart"))
        if not new:
            return
        recent, minutes = state.get("recent", []) + new, state.get("minutes", [])
        newest = max(new[0]["newest"], state.get("newest", new[0]["newest"]))
        # The first minute that is not old yet, within what a long holds.
        limit = max((newest + WINDOW_MS - self.keep_ms) // MINUTE_MS * MINUTE_MS, -2**63)
        if any(e["oldest"] < limit for e in recent):
            rows = table.read(recent, _RECENT)
            # Near the smallest long a window has no minute that fits, and stays.
            old = F.coalesce(_minute() < F.lit(limit), F.lit(False))
            minutes = minutes + self._closed(_newest(rows.where(old)), minutes, new[0]["oldest"])
            recent = table.add(_newest(rows.where(~old)), oldest=F.min("windowStart"))
        table.switch({
            "recent": table.merged(recent, _RECENT, _newest, oldest=F.min("windowStart")),
            "minutes": table.merged(minutes, _MINUTES, _added_up, newest=F.max("minute")), "newest": newest})

    def _closed(self, closed: DataFrame, minutes: list[Entry], oldest: int) -> list[Entry]:
        """Write what ``closed`` adds to ``minutes``, of which only those from ``oldest`` on can change."""
        first = oldest - oldest % MINUTE_MS
        known = self.table.read([e for e in minutes if e["newest"] >= first], _MINUTES)
        return self.table.add(minute_changes(closed, known.where(F.col("minute") >= F.lit(max(first, -2**63)))), newest=F.max("minute"))


def read_count_history(spark: SparkSession, path: str) -> DataFrame:
    """The table's counts over all jobs: ``articleId, windowStart, windowEnd, count, windows``."""
    table = StoredTable(spark, path)
    state = table.state()
    recent = _newest(table.read(state.get("recent", []), _RECENT)).groupBy("articleId", "windowStart").agg(
        F.sum("count").alias("count"), F.lit(1).cast("long").alias("windows"))
    minutes = table.read(state.get("minutes", []), _MINUTES).groupBy("articleId", F.col("minute").alias("windowStart")).agg(
        F.sum("count").alias("count"), F.sum("windows").alias("windows"))
    return _with_end(recent, WINDOW_MS).union(_with_end(minutes, MINUTE_MS))


def _with_end(rows: DataFrame, size_ms: int) -> DataFrame:
    end = F.col("windowStart") + F.lit(size_ms).cast("long")
    return rows.select("articleId", "windowStart", end.alias("windowEnd"), "count", "windows")
