"""Laws that tie the jobs' results to each other."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import events, messages


def as_counter(df, key, value):
    return Counter({tuple(r[k] for k in key): r[value] for r in df.collect()})


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_on_time_counts_plus_corrections_give_window_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    kept = events.backfill_late_drop(spark, folder).groupBy(
        F.col("articleId"), (F.col("eventTime") - F.pmod("eventTime", F.lit(5000))).alias("windowStart")
    ).count()
    merged = as_counter(kept, ["articleId", "windowStart"], "count") + as_counter(
        events.late_count_corrections(spark, folder), ["articleId", "windowStart"], "late")
    whole = as_counter(events.window_counts(spark, folder), ["articleId", "windowStart"], "count")
    assert merged == whole


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_totals_sum_the_five_second_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    five = events.window_counts(spark, folder).collect()
    per_article, per_minute, per_window = Counter(), Counter(), Counter()
    for r in five:
        per_article[(r["articleId"],)] += r["count"]
        per_minute[(r["articleId"], r["windowStart"] - r["windowStart"] % 60000)] += r["count"]
        per_window[(r["windowStart"],)] += r["count"]
    assert as_counter(events.article_totals(spark, folder), ["articleId"], "clicks") == per_article
    assert as_counter(events.minute_counts(spark, folder), ["articleId", "windowStart"], "count") == per_minute
    assert as_counter(events.window_totals(spark, folder), ["windowStart"], "clicks") == per_window


def test_larger_delay_never_lowers_a_count(spark, odd_dir):
    strict = as_counter(events.delayed_window_counts(spark, odd_dir, delay_ms=0),
                        ["articleId", "windowStart"], "count")
    loose = as_counter(events.delayed_window_counts(spark, odd_dir, delay_ms=30000),
                       ["articleId", "windowStart"], "count")
    assert all(loose[k] >= v for k, v in strict.items())
    kept = events.backfill_late_drop(spark, odd_dir).count()
    assert sum(strict.values()) == kept


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reason_counts_sum_to_all_messages(spark, request, which):
    folder = request.getfixturevalue(which)
    total = spark.read.parquet(f"{folder}/click_messages.parquet").count()
    counts = messages.reject_reason_counts(spark, folder)
    assert counts.agg(F.sum("messages")).first()[0] == total
