import functools

import pandas as pd
import pytest

from clickpulse import schemas
from clickpulse.plans import messages, result_sql
from tests import brute
from tests.oracle import assert_same_rows, duck, rows_of_spark

SQL_JOBS = ["consumer_lag_history", "read_input_topic", "consumer_lag", "offset_rewinds", "partition_load",
            "producer_retry_duplicates"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_result_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(messages, name)(spark, folder), folder, result_sql(name))


@functools.lru_cache(maxsize=None)
def decoded_view(folder):
    """DuckDB connection with ``decoded``: every click message with the
    plain-Python decoding beside its topic columns."""
    con = duck(folder)
    rows = con.sql("SELECT ingest_seq, topic, kafka_partition, kafka_offset, msg_key, value, "
                   "broker_time FROM click_messages").fetchall()
    out = []
    for seq, tp, part, off, key, value, bt in rows:
        reason, art, act, ms = brute.classify_click(value)
        out.append((seq, tp, part, off, key, bt, reason, art, act, ms))
    frame = pd.DataFrame(out, columns=["ingest_seq", "topic", "kafka_partition", "kafka_offset",
                                       "msg_key", "broker_time", "reason", "articleId",
                                       "action", "eventTime"])
    frame["eventTime"] = frame["eventTime"].astype("Int64")
    con.register("decoded_frame", frame)
    con.execute("CREATE TABLE decoded AS SELECT ingest_seq, topic, "
                "CAST(kafka_partition AS INT) AS kafka_partition, kafka_offset, msg_key, "
                "broker_time, reason, articleId, action, CAST(eventTime AS BIGINT) AS eventTime "
                "FROM decoded_frame")
    return con


W5 = "(eventTime - ((eventTime % 5000) + 5000) % 5000)"

DECODED_SQL = {
    "classify_click_messages": "SELECT ingest_seq, reason FROM decoded",
    "reject_reason_counts": "SELECT coalesce(reason, 'accepted') AS reason, count(*) AS messages "
                            "FROM decoded GROUP BY 1",
    "decode_click_messages": "SELECT ingest_seq, kafka_partition, kafka_offset, articleId, action, "
                             "eventTime FROM decoded WHERE reason IS NULL",
    "click_counts_backfill": f"SELECT articleId, count(*) AS count, {W5} AS windowStart, "
                             f"{W5} + 5000 AS windowEnd, '{{\"articleId\":' || to_json(articleId) "
                             f"|| ',\"count\":' || count(*) || ',\"windowStart\":' || {W5} "
                             f"|| ',\"windowEnd\":' || ({W5} + 5000) || '}}' AS value "
                             f"FROM decoded WHERE reason IS NULL GROUP BY articleId, {W5}",
    "future_event_times": "SELECT ingest_seq, articleId, eventTime, broker_time, "
                          "eventTime - epoch_ms(broker_time) AS ahead_ms FROM decoded "
                          "WHERE reason IS NULL AND eventTime > epoch_ms(broker_time)",
    "key_payload_mismatch": "SELECT ingest_seq, msg_key, articleId FROM decoded "
                            "WHERE reason IS NULL AND msg_key IS NOT NULL AND msg_key <> articleId",
    "resume_from_commits": f"""
        WITH latest AS (
          SELECT kafka_partition, arg_max(committed_offset, (committed_at, commit_id)) AS c
          FROM offset_commits WHERE group_id = 'click-window-counter' GROUP BY kafka_partition),
        rec AS (
          SELECT topic, kafka_partition, kafka_offset, min(ingest_seq) AS first_seq
          FROM decoded GROUP BY topic, kafka_partition, kafka_offset)
        SELECT d.articleId, count(*) AS count, {W5} AS windowStart, {W5} + 5000 AS windowEnd
        FROM rec JOIN decoded d ON d.ingest_seq = rec.first_seq
        LEFT JOIN latest l ON l.kafka_partition = rec.kafka_partition
        WHERE d.reason IS NULL AND (l.c IS NULL OR rec.kafka_offset >= l.c)
        GROUP BY d.articleId, windowStart""",
}


@pytest.mark.parametrize("name", sorted(DECODED_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_decoding_jobs_match_plain_python(spark, request, which, name):
    folder = request.getfixturevalue(which)
    con = decoded_view(folder)
    rel = con.sql(DECODED_SQL[name])
    df = getattr(messages, name)(spark, folder)
    assert df.columns == rel.columns
    from collections import Counter
    from tests.oracle import _norm
    expected = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    got = Counter(rows_of_spark(df))
    assert got == expected, (len(got), len(expected), list((expected - got).items())[:3],
                             list((got - expected).items())[:3])


def test_backfill_counts_sum_to_accepted(spark, small_dir):
    counts = messages.click_counts_backfill(spark, small_dir)
    accepted = messages.decode_click_messages(spark, small_dir).count()
    assert counts.agg({"count": "sum"}).first()[0] == accepted


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_retry_inflated_counts_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    firsts = con.sql("SELECT kafka_partition, arg_min_null(msg_key, ingest_seq), "
                     "arg_min_null(value, ingest_seq) FROM click_messages "
                     "GROUP BY topic, kafka_partition, kafka_offset").fetchall()
    from collections import Counter
    counted, payloads = Counter(), {}
    for part, key, value in firsts:
        reason, art, _, ms = brute.classify_click(value)
        if reason is None:
            w = ms - ms % 5000
            counted[(art, w)] += 1
            payloads[(part, key, bytes(value))] = (art, w)
    distinct = Counter(payloads.values())
    expected = {(a, w, w + 5000, c, distinct[(a, w)], c - distinct[(a, w)])
                for (a, w), c in counted.items() if c > distinct[(a, w)]}
    got = set(rows_of_spark(messages.retry_inflated_counts(spark, folder)))
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rekeyed_topic_keeps_the_order_of_each_article(spark, request, which, monkeypatch):
    folder = request.getfixturevalue(which)
    monkeypatch.setattr("clickpulse.operators.topic._ARRIVALS", 100)
    first = {tuple(r[:3]): r[3:] for r in decoded_view(folder).sql(
        "SELECT topic, kafka_partition, kafka_offset, ingest_seq, articleId FROM (SELECT * FROM decoded QUALIFY row_number() OVER ("
        "PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingest_seq) = 1) WHERE reason IS NULL").fetchall()}
    rows = messages.rekeyed_topic(spark, folder, partitions=3).collect()
    assert {tuple(r)[:3]: r["new_key"] for r in rows} == {k: article for k, (_, article) in first.items()} and len(rows) == len(first)
    for part in range(3):
        mine = sorted((r for r in rows if r["new_partition"] == part), key=lambda r: r["new_offset"])
        assert [r["new_offset"] for r in mine] == list(range(len(mine)))
        order = [first[tuple(r)[:3]][0] for r in mine]
        assert order == sorted(order)
    assert len({(r["new_key"], r["new_partition"]) for r in rows}) == len({r["new_key"] for r in rows})


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_payload_field_profile(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {}
    for seq, value in duck(folder).sql("SELECT ingest_seq, value FROM click_messages").fetchall():
        if brute.classify_click(value)[0] in ("null_payload", "malformed"):
            continue

        def walk(above, fields, seq=seq):
            for name, v in fields.items():
                path = above + "/" + name.replace("~", "~0").replace("/", "~1")
                kind = {"str": "string", "bool": "boolean", "NoneType": "null", "dict": "object", "list": "array"}.get(
                    type(v).__name__, "number")
                n, a, b = expected.get((path, kind), (0, seq, seq))
                expected[path, kind] = (n + 1, min(a, seq), max(b, seq))
                if kind == "object":
                    walk(path, v)

        walk("", brute._first_object(value))
    rows = messages.payload_field_profile(spark, folder).collect()
    assert {(r["path"], r["type"]): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_retry_duplicates_shuffle_only_what_they_compare(spark, tmp_path):
    # Records made up for this test: (topic, offset, key, value), each in partition 0.
    records = [("t", 0, "k", b"x"), ("t", 0, "k", b"y"),  # archived twice: the first copy counts
               ("t", 1, "k", b"x"), ("u", 1, "k", b"x"),  # the same offset in two topics
               ("t", 2, None, b"x"), ("t", 3, None, b"x"), ("t", 4, "", b"x"), ("t", 5, "k", b"y"),
               ("t", 6, None, None), ("t", 7, None, None), ("t", 8, "e", b""), ("t", 9, "e", b""), ("u", 10, "e", b"")]
    rows = [(seq, topic, 0, offset, key, value, None) for seq, (topic, offset, key, value) in enumerate(records)]
    spark.createDataFrame(rows, schemas.CLICK_MESSAGES).write.parquet(f"{tmp_path}/click_messages.parquet")
    found = messages.producer_retry_duplicates(spark, str(tmp_path))
    assert sorted(((r["msg_key"], bytes(r["value"]), r["offsets"], r["first_offset"]) for r in found.collect()), key=repr) == sorted(
        [("k", b"x", 2, 0), (None, b"x", 2, 2), ("e", b"", 3, 8)], key=repr)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "broker_time" not in plan and "merge_min(kafka_offset" not in plan
