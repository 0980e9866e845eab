import pytest

from clickpulse.operators import decode
from clickpulse.sources.tables import click_messages, count_messages
from tests import brute


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_click_decoding_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = decode.classify_clicks(click_messages(spark, folder)).select(
        "value", "reason", "articleId", "action", "eventTime").collect()
    assert rows
    for r in rows:
        expected = brute.classify_click(r["value"])
        got = (r["reason"], r["articleId"], r["action"], r["eventTime"])
        assert got == expected, (r["value"], got, expected)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_count_decoding_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = decode.classify_counts(count_messages(spark, folder)).select(
        "value", "articleId", "count", "windowStart", "windowEnd", "reason").collect()
    for r in rows:
        expected = brute.classify_count(r["value"])
        got = (r["articleId"], r["count"], r["windowStart"], r["windowEnd"], r["reason"])
        assert got == expected, (r["value"], got, expected)


# Payloads made up for this test: each decoding case once, with the outcome
# the rules give it.
CASES = [
    ('{"articleId":"9","action":"CLICK","eventTime":1000}', None),
    ('{"articleId":"9","action":"CLICK","eventTime":1000,"x":{"y":1}}', None),
    ('{"articleId":"9","eventTime":1000}', None),
    ('{"articleId":"9","action":null,"eventTime":1000}', None),
    ('{"articleId":"9","action":0,"eventTime":1000}', None),
    ('{"articleId":9,"action":"CLICK","eventTime":1000}', None),
    ('{"articleId":"9","action":"CLICK","eventTime":"1000"}', None),
    ('{"articleId":"9","action":"CLICK","eventTime":1000.9}', None),
    ('{"articleId":"7","articleId":"9","action":"CLICK","eventTime":1000}', None),
    ('{"articleId":"9","action":"CLICK","eventTime":1000} junk', None),
    (None, "null_payload"),
    ("", "malformed"),
    ("null", "malformed"),
    ("not json", "malformed"),
    ('{"articleId":"9","action":"CLICK","eventTime":1000', "malformed"),
    ('[{"articleId":"9","action":"CLICK","eventTime":1000}]', "malformed"),
    ("{'articleId':'9','action':'CLICK','eventTime':1000}", "malformed"),
    ('{"articleId":"9","action":"VIEW","eventTime":1000}', "bad_action"),
    ('{"articleId":"9","action":"click","eventTime":1000}', "bad_action"),
    ('{"articleId":"9","action":"CLICK","eventTime":"abc"}', "bad_event_time"),
    ('{"articleId":"9","action":"CLICK","eventTime":99999999999999999999}', "bad_event_time"),
    ('{"articleId":"9","action":"CLICK","eventTime":9223372036854775807}', "bad_event_time"),
    ('{"articleId":"9","action":"CLICK"}', "bad_event_time"),
    ("{}", "bad_event_time"),
    ('{"articleId":{"a":1},"action":"CLICK","eventTime":1000}', "bad_article_id"),
    ('{"action":"CLICK","eventTime":1000}', "bad_article_id"),
]


def test_decoding_cases(spark):
    df = spark.createDataFrame(
        [(i, None if p is None else bytearray(p.encode())) for i, (p, _) in enumerate(CASES)],
        "i int, value binary",
    )
    got = {r["i"]: r for r in decode.classify_clicks(df).collect()}
    for i, (payload, reason) in enumerate(CASES):
        assert got[i]["reason"] == reason, payload
        if reason is None:
            assert got[i]["articleId"] == "9" and got[i]["eventTime"] == 1000, payload
    assert got[4]["action"] == "CLICK" and got[2]["action"] is None


def test_numeric_ids_keep_their_text_and_times_end_at_the_last_digit(spark):
    # Payloads made up for this test.
    ids = ["1", "1.0", "9" * 42, "9" * 41 + "8"]
    rows = [(f'{{"articleId":{i},"eventTime":1000}}',) for i in ids]
    rows.append(('{"articleId":"9","eventTime":"1000\\n"}',))
    found = decode.classify_clicks(spark.createDataFrame(rows, "value string")).select("value", "articleId", "reason").collect()
    got = {r["value"]: (r["articleId"], r["reason"]) for r in found}
    assert [got[v] for v, in rows] == [(i, None) for i in ids] + [(None, "bad_event_time")]


def test_numeric_ids_stay_as_written(spark):
    # Payloads made up for this test; numbers in strings and in other objects must not be taken.
    long = "1234567890123456789012345678901234567.5"
    written = ["1", "1.0", "1.10", "1.1", "1e3", "1E+3", "-0", long, long[:-1] + "6"]
    rest = '"x":"say \\"12\\" {-3","y":{"articleId":7,"z":[1.50,-2]},"action":"CLICK","eventTime":1000'
    payloads = [f'{{{rest},"articleId":{n}}} 9 "' for n in written] + [f'{{"articleId":8,"articleId":{n},{rest}}}' for n in written]
    payloads.append('{"x":"' + '\\\\' * 100_000 + '","articleId":2.50,"eventTime":1000}')
    frame = spark.createDataFrame([(k, p.encode()) for k, p in enumerate(payloads)], "k int, value binary")
    rows = decode.classify_clicks(frame).orderBy("k").collect()
    assert [r["articleId"] for r in rows] == written * 2 + ["2.50"]
