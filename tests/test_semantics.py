"""Window, lateness and restart semantics on small inputs built here."""

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.operators import arrival, windows

# Ten clicks in arrival order, with the windows a zero-delay watermark closes
# (CLOSED) and the one still open at the end (OPEN).
TRACE = [("8", 1721157211797), ("7", 1721157212843), ("8", 1721157213843),
         ("9", 1721157214843), ("10", 1721157215843), ("8", 1721157216843),
         ("6", 1721157217843), ("4", 1721157218843), ("4", 1721157219843),
         ("3", 1721157220843)]
CLOSED = {("7", 1, 1721157210000), ("8", 2, 1721157210000), ("9", 1, 1721157210000),
          ("4", 2, 1721157215000), ("6", 1, 1721157215000), ("8", 1, 1721157215000),
          ("10", 1, 1721157215000)}
OPEN = {("3", 1, 1721157220000)}


def events_df(spark, rows):
    """Typed events with ``seq`` as arrival order."""
    return spark.createDataFrame(
        [(i, a, "CLICK", t, 0) for i, (a, t) in enumerate(rows)], schemas.CLICK_EVENTS)


def as_set(df):
    return {(r["articleId"], r["count"], r["windowStart"]) for r in df.collect()}


def test_trace_in_batch_emits_every_window(spark):
    counts = windows.article_window_counts(events_df(spark, TRACE))
    assert as_set(counts) == CLOSED | OPEN


def test_window_edges_floor_toward_minus_infinity(spark):
    times = [-5001, -5000, -1, 0, 4999, 5000]
    df = windows.with_window(spark.createDataFrame([(t,) for t in times], "eventTime long"))
    got = {r["eventTime"]: (r["windowStart"], r["windowEnd"]) for r in df.collect()}
    assert got == {-5001: (-10000, -5000), -5000: (-5000, 0), -1: (-5000, 0),
                   0: (0, 5000), 4999: (0, 5000), 5000: (5000, 10000)}


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 30), st.integers(-20000, 60000)),
                     min_size=1, max_size=60),
       ranges=st.sampled_from([1, 2, 5, 9]))
def test_range_split_running_max_equals_a_loop(spark, rows, ranges):
    df = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)],
                               "id long, seq long, eventTime long")
    got = {r["id"]: r["seen"] for r in
           arrival.with_seen_before(df, "seq", ranges=ranges).collect()}
    for i, (s, _) in enumerate(rows):
        earlier = [t for (s2, t) in rows if s2 < s]
        assert got[i] == (max(earlier) if earlier else None)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["1", "7", "07", " 7"]),
                               st.integers(-12000, 30000)), min_size=1, max_size=40),
       cut=st.integers(0, 40))
def test_counts_of_parts_merge_to_counts_of_whole(spark, rows, cut):
    df = events_df(spark, rows)
    whole = {(r["articleId"], r["windowStart"]): r["count"]
             for r in windows.article_window_counts(df).collect()}
    parts = [windows.article_window_counts(df.where(F.col("seq") < cut)),
             windows.article_window_counts(df.where(F.col("seq") >= cut))]
    merged = parts[0].unionByName(parts[1]).groupBy("articleId", "windowStart").agg(
        F.sum("count").alias("count"))
    assert {(r["articleId"], r["windowStart"]): r["count"] for r in merged.collect()} == whole
    assert sum(whole.values()) == len(rows)


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 40000)), min_size=1, max_size=25),
       hot=st.integers(0, 12), copies=st.integers(0, 80), ranges=st.sampled_from([2, 4, 8]))
def test_hot_copies_spread_without_changing_lateness(spark, rows, hot, copies, ranges):
    # Events made up for this test: one arrival number repeated as many exact copies.
    by_seq = {}
    for s, t in rows:
        by_seq.setdefault(s, t)
    events = [(s, t) for s, t in by_seq.items()]
    hot_time = by_seq.get(hot, 1234)
    events += [(hot, hot_time)] * copies
    df = spark.createDataFrame([(s, "a", "CLICK", t, 0) for s, t in events], schemas.CLICK_EVENTS)
    got = sorted((r["seq"], r["eventTime"], r["late"]) for r in
                 arrival.mark_late(df, "seq", ranges=ranges).collect())
    want = []
    for s, t in events:
        earlier = [t2 for s2, t2 in events if s2 < s]
        end = t - t % 5000 + 5000
        want.append((s, t, bool(earlier) and max(earlier) >= end))
    assert got == sorted(want)
