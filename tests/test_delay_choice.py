"""The chosen watermark delays against a plain scan in arrival order."""

import pytest

from clickpulse.operators.windows import valid_events
from clickpulse.plans import events
from clickpulse.sources.tables import click_events


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_smallest_delay_for_each_share(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = sorted((r["seq"], r["eventTime"]) for r in valid_events(click_events(spark, folder)).collect())
    excess, seen = [], None
    for _, time in rows:  # copies share a time, so seeing each other changes nothing
        if seen is not None:
            excess.append(seen - (time // 5000 * 5000 + 5000))
        seen = time if seen is None else max(seen, time)
    late = sorted((e for e in excess if e >= 0), reverse=True)
    found = events.watermark_delay_choice(spark, folder).collect()
    assert [r["max_late_per_1000"] for r in found] == [0, 1, 10, 100, 1000]
    for r in found:
        allowed = r["max_late_per_1000"] * len(rows) // 1000
        delay = 0 if len(late) <= allowed else late[allowed] + 1
        assert (r["delay_ms"], r["late"], r["events"]) == (delay, sum(e >= delay for e in late), len(rows))


def test_no_clicks(spark, small_dir):
    from clickpulse.operators.arrival import watermark_delay_choice
    rows = watermark_delay_choice(click_events(spark, small_dir).where("false"), ranges=1).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0)] * 5
