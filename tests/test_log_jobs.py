import pytest

from clickpulse.plans import logs, result_sql
from tests.oracle import assert_same_rows

JOBS = ["parse_tap_log", "parse_aggregation_log", "log_tap_vs_aggregation", "log_error_summary"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_result_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(logs, name)(spark, folder), folder, result_sql(name))


def test_tap_line_edges(spark):
    # Log lines made up for this test.
    lines = [
        "Received event: ArticleId: 9, Action: CLICK, EventTime: 1000",
        "Received event: ArticleId: a, Action: b, Action: CLICK, EventTime: -5",
        "Received event: ArticleId: null, Action: null, EventTime: 7",
        "Received event: ArticleId: 9, Action: CLICK, EventTime: 10x",
        "Received event: ArticleId: 9, Action: CLI",
    ]
    df = spark.createDataFrame(
        [(i, "h", None, m) for i, m in enumerate(lines)],
        "line_id bigint, host string, logged_at timestamp, message string")
    from clickpulse.operators.logs import parse_tap_lines
    got = {r["line_id"]: (r["articleId"], r["action"], r["eventTime"])
           for r in parse_tap_lines(df).collect()}
    assert got == {0: ("9", "CLICK", 1000), 1: ("a, Action: b", "CLICK", -5), 2: (None, None, 7)}
