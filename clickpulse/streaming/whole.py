"""The whole live job as one query: every record is read and decoded once.

The tap log, the closed counts, the rejected records and the positions reached
therefore always cover the same records, from the same start. What the job
must remember between micro-batches is small and changes at once with the batch:
the counts of open windows, the largest event time per topic partition and the
positions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse import schemas
from clickpulse.functions.formats import TAP_TEMPLATE, event_text, templated
from clickpulse.functions.time import MIN_EVENT_MS, WINDOW_MS, window_start
from clickpulse.operators import decode
from clickpulse.operators.export import with_count_value
from clickpulse.sinks.streams import BATCH, read_output
from clickpulse.sinks.stored import StoredTable

_OPEN = "articleId string, windowStart long, count long"
POSITIONS = "topic string, kafka_partition int, committed_offset long, messages long, logged long, rejected long"

Publish = Callable[[DataFrame], None]


class ClickJob:
    """``foreachBatch`` target that runs the job over topic records, with all its output below ``work``:

    ``log`` has a templated line per accepted click, ``counts`` the JSON record
    of each closed window, ``rejected`` the other records with their reason and
    ``positions`` the offsets reached, in the columns of consumer-group commits.
    Each has a folder per batch, which a batch repeated after a failure writes
    again in full. ``publish`` gets the closed counts too, as for a Kafka topic,
    and may get those of a repeated batch twice.

    A window closes when the watermark passes its end, and later clicks of it
    are dropped. The watermark is the largest event time of all records so far
    or, with ``by_partition``, the smallest of the partitions' largest times, so
    that a partition that lags loses nothing; given as a number, no window
    closes before that many partitions had a click. It moves between batches.
    """

    def __init__(self, work: str, group: str = "click-window-counter", size_ms: int = WINDOW_MS,
                 by_partition: int | bool = False, publish: Publish | None = None):
        self.work, self.group, self.size_ms = work.rstrip("/"), group, size_ms
        self.by_partition, self.publish, self.table = by_partition, publish, None

    def _watermark(self, positions: dict[str, dict], ended: int | None) -> int:
        times = [p["newest"] for p in positions.values() if p["newest"] is not None]
        if ended is not None:
            return max(ended, *times)
        if len(times) < int(self.by_partition):
            return MIN_EVENT_MS
        return (min if self.by_partition else max)(times, default=MIN_EVENT_MS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = self.table = self.table or StoredTable(spark, f"{self.work}/state")
        state = table.state()
        if batch_id <= state.get("batch", -1):
            return
        positions, ended, folder = state.get("positions", {}), state.get("ended"), f"{BATCH}={batch_id}"
        end = window_start("eventTime", self.size_ms) + F.lit(self.size_ms)
        is_late = end <= F.lit(self._watermark(positions, ended))
        rows = decode.classify_clicks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clicks = rows.where("reason is null")
            clicks.select(templated(TAP_TEMPLATE, event_text()).alias("value")).write.mode("overwrite").text(
                f"{self.work}/log/{folder}")
            decode.rejected(rows).drop("articleId", "action", "eventTime").write.mode("overwrite").parquet(
                f"{self.work}/rejected/{folder}")
            # Each click adds one to its window, so that new clicks and open windows are added up in a single shuffle.
            new = clicks.where(~is_late).select(
                "articleId", window_start("eventTime", self.size_ms).alias("windowStart"), F.lit(1).cast("long").alias("count"))
            counts = table.read(state.get("open", []), _OPEN).union(new).groupBy("articleId", "windowStart").agg(
                F.sum("count").alias("count"))
            positions = self._advanced(rows.withColumn("late", is_late), positions)
            still_open = self._close(table, counts, self._watermark(positions, ended), folder)
        finally:
            rows.unpersist()
        self._commit(spark, positions, batch_id).write.mode("overwrite").parquet(f"{self.work}/positions/{folder}")
        table.switch(state | {"open": still_open, "positions": positions, "batch": batch_id})

    def _close(self, table: StoredTable, counts: DataFrame, watermark: int, folder: str) -> list[dict]:
        """Write the windows that ``watermark`` has passed; the others stay in the table."""
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            end = F.col("windowStart") + F.lit(self.size_ms).cast("long")
            is_closed = end <= F.lit(watermark)
            closed = with_count_value(counts.where(is_closed).withColumn("windowEnd", end))
            closed.select("value").write.mode("overwrite").text(f"{self.work}/counts/{folder}")
            if self.publish is not None:
                self.publish(closed)
            return table.add(counts.where(~is_closed))
        finally:
            counts.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """End a bounded input: every partition counts as having reached the largest event time."""
        table = self.table = self.table or StoredTable(spark, f"{self.work}/state")
        state = table.state()
        times = [p["newest"] for p in state.get("positions", {}).values() if p["newest"] is not None]
        if times:
            still_open = self._close(table, table.read(state["open"], _OPEN), max(times), f"{BATCH}={state['batch']}-end")
            table.switch(state | {"open": still_open, "ended": max(times)})

    @staticmethod
    def _advanced(rows: DataFrame, positions: dict[str, dict]) -> dict[str, dict]:
        """Positions and totals per topic partition after these rows; a range read again moves none back."""
        is_click = F.col("reason").isNull()
        found = rows.groupBy("topic", "kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("committed_offset"), F.max("eventTime").alias("newest"),
            F.count(F.lit(1)).alias("messages"), F.count_if(is_click).alias("logged"), F.count_if(~is_click).alias("rejected"),
            F.count_if(is_click & F.col("late")).alias("late"),
            *[F.count_if(F.col("reason") == r).alias(f"rejected_{r}") for r in decode.CLICK_REASONS])
        counters = [c for c in found.columns[2:] if c not in ("committed_offset", "newest")]
        out = dict(positions)
        for row in (r.asDict() for r in found.collect()):
            key = f"{row['kafka_partition']} {row['topic']}"
            before = out.get(key, {})
            times = [t for t in (before.get("newest"), row["newest"]) if t is not None]
            out[key] = row | {c: before.get(c, 0) + row[c] for c in counters} | {
                "committed_offset": max(before.get("committed_offset", 0), row["committed_offset"]), "newest": max(times, default=None)}
        return out

    def _commit(self, spark: SparkSession, positions: dict[str, dict], batch_id: int) -> DataFrame:
        """One commit per topic partition; its number is unique among 2^20 partitions a batch."""
        rows = [((batch_id << 20) + k, self.group, p["topic"], p["kafka_partition"], p["committed_offset"], int(time.time() * 1e6))
                for k, p in enumerate(positions.values())]
        frame = spark.createDataFrame(
            rows, "commit_id long, group_id string, topic string, kafka_partition int, committed_offset long, at long")
        return frame.select("commit_id", "group_id", "topic", "kafka_partition", "committed_offset",
                            F.timestamp_micros("at").alias("committed_at"), F.lit(None).cast("int").alias("leader_epoch"))


def start_click_job(messages: DataFrame, job: ClickJob, trigger: dict | None = None) -> StreamingQuery:
    """Run ``job`` over a stream of topic records; it resumes from its checkpoint below its work folder."""
    return (messages.writeStream.foreachBatch(job).option("checkpointLocation", f"{job.work}/checkpoint")
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def _positions(spark: SparkSession, work: str) -> list[dict]:
    return list(StoredTable(spark, f"{work.rstrip('/')}/state").state().get("positions", {}).values())


def job_totals(spark: SparkSession, work: str) -> DataFrame:
    """Per topic partition: the next offset to read, and records read, logged and rejected so far."""
    names = [c.split()[0] for c in POSITIONS.split(", ")]
    return spark.createDataFrame([tuple(p[c] for c in names) for p in _positions(spark, work)], POSITIONS)


def input_totals(spark: SparkSession, work: str) -> DataFrame:
    """``metric, value``: records read, accepted, rejected per reason, and accepted ones dropped as late."""
    names = {"read": "messages", "accepted": "logged", "late": "late"} | {
        f"rejected_{r}": f"rejected_{r}" for r in decode.CLICK_REASONS}
    positions = _positions(spark, work)
    return spark.createDataFrame([(metric, sum(p[c] for p in positions)) for metric, c in names.items()],
                                 "metric string, value long")


def job_commits(spark: SparkSession, work: str) -> DataFrame:
    """The positions after every batch, in the columns of consumer-group commits, so that the job's lag can be measured."""
    return read_output(spark, f"{work.rstrip('/')}/positions", schemas.OFFSET_COMMITS)
