"""Audits of the archived input topic and its consumer-group commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import epoch_ms
from clickpulse.operators.arrival import with_seen_before

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
#: Arrival numbers whose records are numbered together.
_ARRIVALS = 1 << 20


def distinct_records(messages: DataFrame,
                     carry: tuple[str, ...] = ("msg_key", "value", "broker_time")) -> DataFrame:
    """One row per topic record (topic, partition, offset).

    Rows sharing the coordinates are redeliveries by the archiver; the copy
    with the smallest ``ingest_seq`` supplies the columns in ``carry``; name only those that are read, since
    all of them are shuffled.
    ``min_by`` aggregates partially before the shuffle, so a record archived
    many times costs one partial row per task.
    """
    first = F.min_by(F.struct(*carry), F.col("ingest_seq"))
    return (
        messages.groupBy(*RECORD_KEY)
        .agg(first.alias("_first"), F.min("ingest_seq").alias("first_seq"),
             F.count(F.lit(1)).alias("copies"))
        .select(*RECORD_KEY, *[f"_first.{c}" for c in carry], "first_seq", "copies")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit of each (group_id, kafka_partition): largest
    ``committed_at``, ties to the larger ``commit_id``."""
    order = F.struct("committed_at", "commit_id")
    return commits.groupBy("group_id", "kafka_partition").agg(
        F.max_by("committed_offset", order).alias("committed_offset")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each
    partition: the end offset, the lag and the records still to read.

    Each offset is placed once between the sorted positions its partition's
    groups committed; the records past a position are then summed from the
    end. The positions are broadcast as one row per topic partition.
    """
    latest = latest_commits(commits)
    cuts = latest.groupBy("kafka_partition").agg(F.array_sort(F.collect_set("committed_offset")).alias("cuts"))
    offsets = messages.select("kafka_partition", "kafka_offset").distinct()
    passed = F.size(F.filter("cuts", lambda cut: cut <= F.col("kafka_offset")))
    between = offsets.join(F.broadcast(cuts), "kafka_partition").groupBy("kafka_partition", passed.alias("place")).agg(
        F.count(F.lit(1)).alias("n"), F.max("kafka_offset").alias("last"))
    # Place k holds the offsets from the k-th position up to the next one.
    ends = between.groupBy("kafka_partition").agg((F.max("last") + 1).alias("end_offset"))
    positions = cuts.select("kafka_partition", F.posexplode("cuts").alias("at", "committed_offset")).withColumn(
        "place", F.col("at") + 1)
    to_the_end = Window.partitionBy("kafka_partition").orderBy(F.desc("place"))
    pending = positions.join(between, ["kafka_partition", "place"], "left").select(
        "kafka_partition", "committed_offset", F.coalesce(F.sum("n").over(to_the_end), F.lit(0)).alias("pending"))
    end = F.coalesce("end_offset", F.lit(0).cast("long"))
    return latest.join(pending, ["kafka_partition", "committed_offset"]).join(ends, "kafka_partition", "left").select(
        "group_id", "kafka_partition", "committed_offset", end.alias("end_offset"),
        F.greatest(end - F.col("committed_offset"), F.lit(0).cast("long")).alias("lag"),
        F.col("pending").cast("long").alias("pending"))


def offset_rewinds(commits: DataFrame, ranges: int | None = None) -> DataFrame:
    """Commits that moved a group backwards in a partition, and by how much:
    a commit below the highest offset any earlier commit (by ``committed_at``,
    then ``commit_id``) of the same group and partition committed.

    The running maximum uses the range-split scan of
    :func:`clickpulse.operators.arrival.with_seen_before`, so a partition
    holding most commits is still spread over many tasks.
    """
    timed = commits.withColumn("_at", F.unix_micros("committed_at"))
    marked = with_seen_before(timed, "_at", value="committed_offset", out="_high",
                              ranges=ranges, keys=["group_id", "kafka_partition"],
                              tiebreak=["commit_id"])
    return marked.where(F.col("committed_offset") < F.col("_high")).select(
        "commit_id", "group_id", "kafka_partition", "committed_offset",
        (F.col("_high") - F.col("committed_offset")).alias("rewound_by"),
    )


def records_from_commits(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records a group reads again after a stop: offsets at or past its latest
    commit in their partition, and all records of partitions it never
    committed. The broadcast has one row per topic partition."""
    latest = latest_commits(commits.where(F.col("group_id") == F.lit(group))).select(
        "kafka_partition", "committed_offset")
    return (
        records.join(F.broadcast(latest), "kafka_partition", "left")
        .where(F.col("committed_offset").isNull()
               | (F.col("kafka_offset") >= F.col("committed_offset")))
        .drop("committed_offset")
    )


def records_before_commits(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records a group had read when it last committed: offsets below its
    latest commit in their partition (none for partitions it never committed)."""
    latest = latest_commits(commits.where(F.col("group_id") == F.lit(group))).select(
        "kafka_partition", "committed_offset")
    return (
        records.join(F.broadcast(latest), "kafka_partition", "inner")
        .where(F.col("kafka_offset") < F.col("committed_offset"))
        .drop("committed_offset")
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Payloads written more than once at different offsets of a partition
    under the same key (null keys form a key of their own).

    Several topics may hold a payload at the same offset, which then counts once.
    """
    return (
        records.where(F.col("value").isNotNull())
        .select("kafka_partition", "msg_key", "value", "kafka_offset").distinct()
        .groupBy("kafka_partition", "msg_key", "value")
        .agg(F.count(F.lit(1)).alias("offsets"),
             F.min("kafka_offset").alias("first_offset"))
        .where(F.col("offsets") >= 2)
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Records per partition, their share of all records, and the key that
    dominates each partition (most records, ties to the smallest key).

    Keys are counted per (partition, key) with partial aggregation, and the
    top key is a ``min`` over (minus count, key), an ordinary aggregate, so
    no task sorts a partition's keys.
    """
    per_key = records.groupBy("kafka_partition", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("msg_key").isNotNull(), F.struct((-F.col("n")).alias("neg"), "msg_key")))
    per_partition = per_key.groupBy("kafka_partition").agg(
        F.sum("n").alias("records"),
        top.alias("_top"),
        F.sum(F.when(F.col("msg_key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
    )
    total = records.agg(F.count(F.lit(1))).scalar()
    return per_partition.select(
        "kafka_partition", "records",
        (F.col("records").cast("double") / total.cast("double")).alias("share"),
        F.col("_top.msg_key").alias("top_key"),
        (-F.col("_top.neg")).alias("top_records"),
        F.col("null_keys").cast("long").alias("null_keys"),
    )


def key_payload_mismatch(accepted: DataFrame) -> DataFrame:
    """Accepted keyed records whose key is not the payload's article id."""
    return accepted.where(
        F.col("msg_key").isNotNull() & (F.col("msg_key") != F.col("articleId"))
    ).select("ingest_seq", "msg_key", "articleId")


def future_event_times(accepted: DataFrame) -> DataFrame:
    """Accepted records stamped later than the broker appended them."""
    ahead = F.col("eventTime") - epoch_ms("broker_time")
    return accepted.where(ahead > 0).select(
        "ingest_seq", "articleId", "eventTime", "broker_time", ahead.alias("ahead_ms")
    )


def retry_inflated_counts(accepted_records: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per article and window of accepted topic records (one per offset): the
    count the job makes (``counted``), the count with producer retries
    removed (one per partition, key and payload), and the difference;
    windows without retries are left out.

    A payload decodes to one article and time, so grouping on the payload
    with its decoded fields keeps a hash aggregate; both groupings combine
    partially before their shuffles.
    """
    payloads = accepted_records.groupBy(
        "kafka_partition", "msg_key", "value", "articleId", "eventTime"
    ).agg(F.count(F.lit(1)).alias("_offsets"))
    start = F.col("eventTime") - F.pmod("eventTime", F.lit(size_ms).cast("long"))
    per_window = payloads.groupBy("articleId", start.alias("windowStart")).agg(
        F.sum("_offsets").cast("long").alias("counted"),
        F.count(F.lit(1)).alias("without_retries"),
    )
    return per_window.where(F.col("counted") > F.col("without_retries")).select(
        "articleId", "windowStart",
        (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowEnd"),
        "counted", "without_retries",
        (F.col("counted") - F.col("without_retries")).alias("retries"),
    )


def rekeyed(records: DataFrame, partitions: int = 16) -> DataFrame:
    """Accepted records keyed by their article, with the partition and offset they get in a topic of ``partitions``.

    Offsets follow ``first_seq``. Records are numbered within blocks of arrival
    numbers and shifted by the sizes of earlier blocks, so the partition of a
    very popular article is numbered by many tasks.
    """
    placed = records.select(
        *RECORD_KEY, F.col("articleId").alias("new_key"), "value", "first_seq",
        F.pmod(F.xxhash64("articleId"), F.lit(partitions)).cast("int").alias("new_partition"),
        F.floor(F.col("first_seq") / _ARRIVALS).alias("_block"))
    earlier = Window.partitionBy("new_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("new_partition", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "new_partition", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy("new_partition", "_block").orderBy("first_seq"))
    return placed.withColumn("_place", place).join(shifts, ["new_partition", "_block"]).select(
        *RECORD_KEY, "new_key", "value", "new_partition", (F.col("_shift") + F.col("_place") - 1).alias("new_offset"))
