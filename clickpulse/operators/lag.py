"""How far consumer groups trailed their topic at every commit.

The next record of a commit is the first at or past its offset among those the
broker had by then. Broker times need not rise with the offsets, so both limits
count. Offsets are cut into blocks: most commits find their record in their own
block, the others first find the next block with an early enough record.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import epoch_ms
from clickpulse.operators.arrival import with_seen_before
from clickpulse.operators.topic import distinct_records

# The searches travel to the executors with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets per block.
BLOCK = 1 << 16
#: Tasks over which the commits of one partition are spread when they look for a block.
SPREAD = 32
PARTITION = ["topic", "kafka_partition"]
_WANTED = "commit_id long, topic string, kafka_partition int, block long, start long, until long"


def first_at_most(values: np.ndarray, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each ``start`` the first place from there on with a value of at most
    ``limit``; the number of values where there is none."""
    n = len(values)
    # Entry i of table k is the smallest of the 2^k values from i on; the end stops every search.
    tables = [np.append(values, np.iinfo(np.int64).min)]
    while 1 << len(tables) <= n:
        step = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1], tables[-1][np.minimum(np.arange(n + 1) + step, n)]))
    at = start.copy()
    for k in range(len(tables) - 1, -1, -1):
        at += np.where(tables[k][at] > limit, 1 << k, 0)
    return at


def _in_block(wanted: pd.DataFrame, records: pd.DataFrame) -> pd.DataFrame:
    """The first record of a block at or past ``start`` and not after ``until``, for each wanted row."""
    records = records.sort_values("kafka_offset")
    offsets, times = (records[c].to_numpy(np.int64) for c in ("kafka_offset", "at"))
    place = first_at_most(times, np.searchsorted(offsets, wanted["start"].to_numpy(np.int64)), wanted["until"].to_numpy(np.int64))
    found = np.append(times, 0)[place]
    return wanted.assign(found=pd.Series(found, index=wanted.index).astype("Int64").where(place < len(times)))


def _next_block(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """The next block after a wanted row's own that has an early enough record; rows without one are left out."""
    blocks = blocks.sort_values("block")
    numbers, times = (blocks[c].to_numpy(np.int64) for c in ("block", "at"))
    start = np.searchsorted(numbers, wanted["block"].to_numpy(np.int64), side="right")
    place = first_at_most(times, start, wanted["until"].to_numpy(np.int64))
    kept = place < len(numbers)
    return wanted[kept].assign(block=numbers[place[kept]], start=0).drop(columns="part")


def next_records(records: DataFrame, wanted: DataFrame) -> DataFrame:
    """``commit_id, found``: the broker time (``at``) of each wanted row's next record, null where there is none."""
    key, result = [*PARTITION, "block"], _WANTED + ", found long"
    own = wanted.groupBy(*key).cogroup(records.groupBy(*key)).applyInPandas(_in_block, result).checkpoint()
    parts = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    blocks = records.groupBy(*key).agg(F.min("at").alias("at")).withColumn("part", F.explode(parts))
    open_ = own.where("found is null").drop("found").withColumn("part", F.pmod("commit_id", F.lit(SPREAD)).cast("int"))
    moved = open_.groupBy(*PARTITION, "part").cogroup(blocks.groupBy(*PARTITION, "part")).applyInPandas(_next_block, _WANTED)
    later = moved.groupBy(*key).cogroup(records.groupBy(*key)).applyInPandas(_in_block, result)
    return own.select("commit_id", "found").union(later.select("commit_id", "found")).groupBy("commit_id").agg(
        F.max("found").alias("found"))


def consumer_lag_history(commits: DataFrame, messages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every commit with the partition's end at its time, its distance from there
    in records, and how long its next record had been waiting (in ms)."""
    block = F.expr(f"kafka_offset div {BLOCK}")
    records = distinct_records(messages, ("broker_time",)).select(
        *PARTITION, "kafka_offset", block.alias("block"), F.unix_micros("broker_time").alias("at"))
    until = F.unix_micros("committed_at")
    wanted = commits.select("commit_id", *PARTITION, F.expr(f"committed_offset div {BLOCK}").alias("block"),
                            F.col("committed_offset").alias("start"), until.alias("until"))
    # In order of time, a commit comes after the records of the same moment.
    timeline = records.select(*PARTITION, (F.col("at") * 2).alias("_at"), "kafka_offset", F.lit(None).cast("long").alias("commit_id")).union(
        commits.select(*PARTITION, until * 2 + 1, F.lit(None).cast("long"), "commit_id"))
    ends = with_seen_before(timeline, "_at", value="kafka_offset", out="_last", ranges=ranges, keys=PARTITION).where(
        "commit_id is not null").select("commit_id", F.coalesce(F.col("_last") + 1, F.lit(0)).alias("end_offset"))
    return commits.join(ends, "commit_id").join(next_records(records, wanted), "commit_id").select(
        "commit_id", "group_id", "kafka_partition", "committed_at", "committed_offset", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        (epoch_ms("committed_at") - epoch_ms(F.timestamp_micros("found"))).alias("behind_ms"))
