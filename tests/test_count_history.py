"""Published counts kept by window and, once old, by the minute."""

import json
import random
from datetime import datetime, timedelta

import pytest

from clickpulse import schemas
from clickpulse.session import new_work_dir
from clickpulse.sinks import stored
from clickpulse.sinks.stored import StoredTable
from clickpulse.streaming.history import CountHistory, read_count_history
from tests.oracle import rows_of_spark


def made_up_records(n, seed):
    """Count records of two jobs and one without a name, many replacing an earlier one."""
    rng, start = random.Random(seed), datetime(2024, 1, 1)
    rows = []
    for seq in range(n):
        at = rng.randrange(-60, 60) * 5000
        value = {"articleId": rng.choice("ab"), "count": rng.randint(1, 9), "windowStart": at, "windowEnd": at + rng.choice([5000, 5000, 60000])}
        rows.append({"ingest_seq": seq, "producer_job": rng.choice(["x", "y", None]), "value": bytearray(json.dumps(value).encode()),
                     "broker_time": start + timedelta(seconds=rng.randint(0, 50)), "kafka_partition": 0, "kafka_offset": seq} | {"_": value})
    return rows


def plain_history(rows, keep):
    newest = {}
    for r in sorted(rows, key=lambda r: (r["broker_time"], r["ingest_seq"])):
        v = r["_"]
        if v["windowEnd"] - v["windowStart"] == 5000:
            newest[v["articleId"], v["windowStart"], r["producer_job"]] = v["count"]
    last, out = max(k[1] for k in newest) + 5000, {}
    for (article, at, _), count in newest.items():
        minute = at // 60000 * 60000
        key = (article, minute, minute + 60000) if minute + 60000 <= last - keep else (article, at, at + 5000)
        total, windows = out.get(key, (0, set()))
        out[key] = total + count, windows | {at}
    return sorted((*k, c, len(w)) for k, (c, w) in out.items())


def batch_of(spark, rows):
    names = schemas.COUNT_MESSAGES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.COUNT_MESSAGES)


def test_any_order_and_batches_give_the_same_history(spark, monkeypatch):
    monkeypatch.setattr(stored, "FAN", 3)
    rows, keep = made_up_records(400, 3), 120_000
    for seed in (1, 2):
        shuffled = random.Random(seed).sample(rows, len(rows))
        path = new_work_dir(spark, "history-test")
        target = CountHistory(path, keep)
        for number in range(5):
            part = shuffled[number * 80:(number + 1) * 80]
            target(batch_of(spark, part), number)
            seen = shuffled[:(number + 1) * 80]
            assert sorted(rows_of_spark(read_count_history(spark, path))) == plain_history(seen, keep)
        CountHistory(path, keep)(batch_of(spark, shuffled[100:300]), 9)  # read again after a restart
        assert sorted(rows_of_spark(read_count_history(spark, path))) == plain_history(rows, keep)


def test_a_correction_reaches_a_merged_minute_and_its_windows_are_gone(spark):
    path = new_work_dir(spark, "history-test")
    target = CountHistory(path, 0)
    at = datetime(2024, 1, 1)

    def record(seq, start, count, job="x"):
        value = {"articleId": "a", "count": count, "windowStart": start, "windowEnd": start + 5000}
        return {"ingest_seq": seq, "producer_job": job, "value": bytearray(json.dumps(value).encode()),
                "broker_time": at + timedelta(seconds=seq), "kafka_partition": 0, "kafka_offset": seq}

    target(batch_of(spark, [record(1, 0, 5), record(2, 5000, 7), record(3, 60_000, 1)]), 0)
    before = read_count_history(spark, path)
    target(batch_of(spark, [record(4, 120_000, 2), record(9, 0, 3), record(5, 10_000, 4, None)]), 1)
    target(batch_of(spark, [record(6, 0, 100)]), 2)  # older than the count it would replace
    target(batch_of(spark, []), 3)
    assert sorted(rows_of_spark(before)) == [("a", 0, 60_000, 12, 2), ("a", 60_000, 65_000, 1, 1)]
    assert sorted(rows_of_spark(read_count_history(spark, path))) == [
        ("a", 0, 60_000, 14, 3), ("a", 60_000, 120_000, 1, 1), ("a", 120_000, 125_000, 2, 1)]
    table = StoredTable(spark, path)
    recent = table.read(table.state()["recent"], "articleId string, windowStart long")
    assert [r["windowStart"] for r in recent.collect()] == [120_000]


def test_no_records_give_no_history(spark):
    assert read_count_history(spark, new_work_dir(spark, "history-test")).count() == 0
