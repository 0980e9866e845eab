import json
from collections import Counter, defaultdict

import pytest

from clickpulse.plans import demo
from clickpulse.sources.tables import demo_runs


def valid_runs(spark, folder):
    return {r["run_id"]: r for r in demo_runs(spark, folder).collect()
            if r["n_events"] is not None and r["n_events"] >= 1
            and r["events_per_second"] is not None and r["events_per_second"] > 0}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_full_deck_meets_its_quotas(spark, request, which):
    folder = request.getfixturevalue(which)
    runs = valid_runs(spark, folder)
    decks = defaultdict(Counter)
    seqs = defaultdict(set)
    for r in demo.generate_clicks(spark, folder).collect():
        run = runs[r["run_id"]]
        assert r["action"] == "CLICK"
        assert r["eventTime"] == run["start_ms"] + r["seq"] * (1000 // run["events_per_second"])
        decks[(r["run_id"], r["seq"] // 55)][r["articleId"]] += 1
        seqs[r["run_id"]].add(r["seq"])
    for run_id, run in runs.items():
        assert seqs[run_id] == set(range(run["n_events"]))
    for (run_id, deck), counts in decks.items():
        full = (deck + 1) * 55 <= runs[run_id]["n_events"]
        for i in range(1, 11):
            if full:
                assert counts[str(i)] == i
            else:
                assert counts[str(i)] <= i


def test_local_run_logs_every_click_and_count(spark, small_dir):
    runs = valid_runs(spark, small_dir)
    events, totals = Counter(), Counter()
    for r in demo.click_counts_local_run(spark, small_dir).collect():
        if r["kind"] == "event":
            assert r["line"].startswith("Received event: ArticleId: ")
            events[r["run_id"]] += 1
        else:
            assert r["kind"] == "aggregation" and r["line"].startswith("Aggregation: {")
            totals[r["run_id"]] += json.loads(r["line"][len("Aggregation: "):])["count"]
    expected = {k: v["n_events"] for k, v in runs.items()}
    assert dict(events) == expected and dict(totals) == expected
