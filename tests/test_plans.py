"""Physical-plan properties the jobs rely on for large inputs."""

import re

from pyspark.sql import functions as F

from clickpulse.operators.arrival import with_seen_before
from clickpulse.plans import events, messages


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_window_count_is_one_shuffle_after_a_partial_count(spark, small_dir):
    plan = executed(events.window_counts(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Python" not in plan


def test_validity_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = executed(events.window_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(articleId), IsNotNull(eventTime)" in plan
    scan = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "source_partition" not in scan and "seq" not in scan


def test_each_payload_is_parsed_once_even_when_filtered(spark, small_dir):
    df = messages.accepted_messages(spark, small_dir)
    plan = optimized(df)
    # The second read is of numeric ids only, as text, behind a check of their type.
    assert plan.count("from_json(") == 2
    assert plan.count("from_json(StructField(articleId,StringType") == 1
    assert executed(df).count("from_json(") == 2


def test_lateness_scan_shuffles_by_range_not_into_one_task(spark, small_dir):
    plan = executed(events.backfill_late_drop(spark, small_dir))
    assert "Exchange shufflepartitionidpassthrough(direct_shuffle_partition_id(_arrival_range" in plan
    # The only single-partition exchange carries one row per arrival range.
    for m in re.finditer(r"Exchange SinglePartition", plan):
        below = plan[m.end():m.end() + 400]
        assert "HashAggregate(keys=[_arrival_range" in below
    assert "Python" not in plan


def test_decoded_fields_are_compiled_by_whole_stage_codegen(spark, small_dir):
    plan = executed(messages.accepted_messages(spark, small_dir))
    steps = [line for line in plan.split("\n") if "AS _reason" in line or "AS _millis" in line]
    assert steps
    for line in steps:
        assert re.match(r"^[\s:+-]*\*\(\d+\) Project", line), line[:120]


def test_top_articles_limit_each_task_before_the_shuffle(spark, small_dir):
    plan = executed(events.top_articles_per_window(spark, small_dir))
    # The partial limit sits below the exchange on the window start.
    assert re.search(r"Exchange hashpartitioning\(windowStart#\d+L?, \d+\)[\s\S]*"
                     r"WindowGroupLimit \[windowStart#\d+L?\][^\n]*Partial", plan)
    assert "Python" not in plan


def test_partition_reports_keep_filters_at_the_scan(spark, small_dir):
    for df in [events.idle_partition_windows(spark, small_dir),
               events.partition_silences(spark, small_dir),
               events.window_count_changes(spark, small_dir)]:
        plan = executed(df)
        assert "PushedFilters: [IsNotNull(articleId), IsNotNull(eventTime)" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "Python" not in plan


def test_partition_load_reads_no_payloads(spark, small_dir):
    assert "value" not in executed(messages.partition_load(spark, small_dir)).split("ReadSchema")[-1]


def test_arrival_ranges_share_the_rows_evenly(spark):
    clicks = spark.range(40_000).select(F.col("id").alias("seq"), F.col("id").alias("eventTime"))
    scanned = with_seen_before(clicks, "seq", ranges=40)
    loads = [r["count"] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(loads) == 40_000 and max(loads) < 2 * 40_000 / 40
