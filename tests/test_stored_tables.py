"""Tables that a stream keeps current: any batching, repeats and restarts give the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.consumed import RANGES, consumed_ranges, not_consumed
from clickpulse.session import new_work_dir
from clickpulse.sinks import stored
from clickpulse.sinks.stored import StoredTable
from clickpulse.sources.tables import click_messages
from clickpulse.streaming.tables import LandedClicks, read_landed_clicks
from tests.test_message_jobs import decoded_view

KEPT = """
  SELECT ingest_seq, kafka_partition, kafka_offset, articleId, action, eventTime, epoch_us(broker_time)
  FROM decoded WHERE reason IS NULL AND broker_time > (
    SELECT max(broker_time) FROM decoded WHERE reason IS NULL) - to_milliseconds({keep})"""


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def clicks_of(df):
    return rows_of(df.withColumn("broker_time", F.unix_micros("broker_time")))


def batches(spark, folder, parts):
    """The archived topic in order of arrival, in uneven parts."""
    messages = click_messages(spark, folder)
    numbers = sorted(r[0] for r in messages.select("ingest_seq").collect())
    cuts = sorted(random.Random(parts).sample(numbers[1:], parts - 1))
    return [messages.where((F.col("ingest_seq") >= a) & (F.col("ingest_seq") < b)) for a, b in zip([numbers[0], *cuts], [*cuts, numbers[-1] + 1])]


def test_landing_many_batches_keeps_few_folders(spark, small_dir, monkeypatch):
    monkeypatch.setattr(stored, "FAN", 3)
    path, keep = new_work_dir(spark, "landed-test"), 900_000
    parts = batches(spark, small_dir, 12)
    target, read_before = LandedClicks(path, keep), None
    for number, batch in enumerate(parts):
        target(batch, number)
        if number == 9:
            read_before = read_landed_clicks(spark, path), clicks_of(read_landed_clicks(spark, path))
        if number == 10:
            LandedClicks(path, keep)(batch, number)  # repeated after a restart
    rows = clicks_of(read_landed_clicks(spark, path))
    assert rows == sorted(decoded_view(small_dir).sql(KEPT.format(keep=keep)).fetchall(), key=repr)
    assert clicks_of(read_before[0]) == read_before[1]  # a reader that began earlier is not disturbed
    assert len(StoredTable(spark, path).state()["clicks"]) <= 2 * 8
    assert len(StoredTable(spark, path).unused()) <= 3 * (stored.STATES_KEPT + 1)


def test_ranges_of_offsets(spark, monkeypatch):
    monkeypatch.setattr("clickpulse.operators.consumed.BLOCK", 16)
    rng = random.Random(2)
    known, seen = None, set()
    for _ in range(4):
        batch = [("t", rng.randint(0, 1), rng.randint(0, 60)) for _ in range(30)]
        records = spark.createDataFrame(batch, "topic string, kafka_partition int, kafka_offset long")
        if known is not None:
            assert rows_of(not_consumed(records, known)) == sorted((b for b in batch if b not in seen), key=repr)
        known = spark.createDataFrame(consumed_ranges(records, known).collect(), RANGES)
        seen |= set(batch)
        held = [(r["topic"], r["kafka_partition"], k) for r in known.collect() for k in range(r["first"], r["last"] + 1)]
        assert sorted(held) == sorted(seen)
