import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickpulse import schemas
from clickpulse.operators import windows

from clickpulse.plans import events

JOBS = ["window_close_delay", 
    "assign_windows", "window_counts", "minute_counts", "partition_window_counts",
    "article_totals", "window_totals", "count_json_records", "count_text_lines",
    "click_event_producer", "dedupe_landed_events", "partition_watermarks",
    "min_watermark_closed_counts", "backfill_late_drop", "arrival_disorder_classes",
    "late_count_corrections", "delayed_window_counts", "hot_article_share",
    "late_clicks_by_partition", "idle_partition_windows", "top_articles_per_window",
    "window_count_changes", "partition_silences",
]


def _held_windows_by_loop(rows):
    """Held windows, counted one row at a time."""
    valid = [(p, t) for _, a, act, t, p in rows
             if a is not None and t is not None and act in (None, "CLICK")]
    marks = {}
    for p, t in valid:
        marks[p] = max(marks.get(p, t), t)
    if not marks:
        return []
    fastest = max(marks.values())
    slow_wm, slow_p = min((wm, p) for p, wm in marks.items())
    clicks = {}
    for _, t in valid:
        end = t - t % 5000 + 5000
        if slow_wm < end <= fastest:
            clicks[end] = clicks.get(end, 0) + 1
    return sorted(
        (end - 5000, end, n, sum(1 for wm in marks.values() if wm < end), slow_p, slow_wm,
         fastest - end)
        for end, n in clicks.items())


def test_a_silent_partition_holds_later_windows(spark):
    # Partition 2 stops at 4,999, partition 1 at 6,000, partition 0 runs on
    # to 17,000; rows include a copy, a null article, a VIEW and a time
    # before 1970.
    rows = [(1, "a", "CLICK", 1000, 0), (2, "b", None, 4999, 2), (3, "a", "CLICK", 6000, 1),
            (3, "a", "CLICK", 6000, 1), (4, None, "CLICK", 20000, 1), (5, "c", "VIEW", 30000, 0),
            (6, "a", "CLICK", 12000, 0), (7, "b", "CLICK", 17000, 0), (8, "a", "CLICK", -1, 1)]
    df = spark.createDataFrame(rows, schemas.CLICK_EVENTS)
    got = sorted(tuple(r) for r in windows.idle_partition_windows(df).collect())
    assert got == _held_windows_by_loop(rows)
    assert [g[:4] for g in got] == [(0, 5000, 2, 1), (5000, 10000, 2, 2), (10000, 15000, 1, 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-8000, 40000)), min_size=1, max_size=40))
def test_held_windows_equal_a_loop(spark, events):
    rows = [(i, "a", "CLICK", t, p) for i, (p, t) in enumerate(events)]
    df = spark.createDataFrame(rows, schemas.CLICK_EVENTS)
    got = sorted(tuple(r) for r in windows.idle_partition_windows(df).collect())
    assert got == _held_windows_by_loop(rows)


def _top_by_loop(rows, k):
    counts = {}
    for _, a, act, t, _ in rows:
        if a is not None and t is not None and act in (None, "CLICK"):
            key = (t - t % 5000, a)
            counts[key] = counts.get(key, 0) + 1
    out = []
    for start in sorted({s for s, _ in counts}):
        here = sorted(((n, a) for (s, a), n in counts.items() if s == start),
                      key=lambda x: (-x[0], x[1].encode("utf-8")))
        total = sum(n for n, _ in here)
        out += [(start, start + 5000, i + 1, a, n, n / total) for i, (n, a) in enumerate(here[:k])]
    return sorted(out)


def test_top_articles_rank_ties_by_id_and_skip_invalid_rows(spark):
    rows = [(1, "b", "CLICK", 100, 0), (2, "a", None, 200, 1), (3, "c", "CLICK", 300, 0),
            (3, "c", "CLICK", 300, 0), (4, "d", "VIEW", 400, 0), (5, None, "CLICK", 500, 0),
            (6, " a", "CLICK", 600, 1), (7, "a", "CLICK", -4000, 0), (8, "b", "click", 700, 0)]
    df = spark.createDataFrame(rows, schemas.CLICK_EVENTS)
    got = sorted(tuple(r) for r in windows.top_articles(df, k=2).collect())
    assert got == _top_by_loop(rows, 2)
    assert [(g[2], g[3], g[4]) for g in got if g[0] == 0] == [(1, "c", 2), (2, " a", 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "10", "x"]), st.integers(-6000, 16000)),
                min_size=1, max_size=40), st.integers(1, 4))
def test_top_articles_equal_a_loop(spark, events, k):
    rows = [(i, a, "CLICK", t, 0) for i, (a, t) in enumerate(events)]
    df = spark.createDataFrame(rows, schemas.CLICK_EVENTS)
    got = sorted(tuple(r) for r in windows.top_articles(df, k=k).collect())
    assert got == _top_by_loop(rows, k)


def test_count_changes_compare_with_the_window_just_before(spark):
    # Article a: 2 clicks in [0, 5000), 1 in [5000, 10000), none in
    # [10000, 15000), 1 in [15000, 20000); b appears once, before 1970.
    rows = [(1, "a", "CLICK", 10, 0), (1, "a", "CLICK", 10, 0), (2, "a", None, 5001, 0),
            (3, "a", "CLICK", 15000, 0), (4, "b", "CLICK", -1, 0), (5, "a", "VIEW", 12000, 0)]
    df = spark.createDataFrame(rows, schemas.CLICK_EVENTS)
    got = sorted(tuple(r) for r in windows.window_count_changes(df).collect())
    assert got == [("a", 0, 5000, 2, 0, 2), ("a", 5000, 10000, 1, 2, -1),
                   ("a", 15000, 20000, 1, 0, 1), ("b", -5000, 0, 1, 0, 1)]


def test_silences_are_runs_of_empty_windows_per_partition(spark):
    # Partition 0 has clicks in windows 0, 1 and 4 (and a VIEW in window 2);
    # partition 1 in windows -1 and 3, with a copy and a null article.
    rows = [(1, "a", "CLICK", 10, 0), (2, "a", "CLICK", 5000, 0), (3, "b", "VIEW", 10000, 0),
            (4, "a", None, 24999, 0), (5, "c", "CLICK", -3, 1), (5, "c", "CLICK", -3, 1),
            (6, None, "CLICK", 6000, 1), (7, "c", "CLICK", 15000, 1)]
    df = spark.createDataFrame(rows, schemas.CLICK_EVENTS)
    got = sorted(tuple(r) for r in windows.partition_silences(df).collect())
    assert got == [(0, 10000, 20000, 2), (1, 0, 15000, 3)]


def test_top_articles_needs_a_positive_k(spark):
    df = spark.createDataFrame([(1, "a", "CLICK", 0, 0)], schemas.CLICK_EVENTS)
    with pytest.raises(ValueError):
        windows.top_articles(df, k=0)
