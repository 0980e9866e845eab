"""The live job as one query: all outputs cover the same records, whatever the batches and stops."""

import pytest

from clickpulse.operators import topic
from clickpulse.plans.messages import read_count_lines
from clickpulse.session import new_work_dir
from clickpulse.streaming.whole import ClickJob, job_totals
from tests.test_stored_tables import batches, rows_of

TOTALS = """
  SELECT topic, kafka_partition, max(kafka_offset) + 1 AS committed_offset, count(*) AS messages,
         count(*) FILTER (reason IS NULL) AS logged, count(*) FILTER (reason IS NOT NULL) AS rejected
  FROM decoded GROUP BY ALL"""


def test_slowest_partition_holds_windows_open(spark):
    # Clicks made up for this test: partition 1 is a minute behind partition 0.
    def record(k, part, time):
        return (k, "t", part, k, None, f'{{"articleId":"a","eventTime":{time}}}'.encode(), None)

    schema = "ingest_seq long, topic string, kafka_partition int, kafka_offset long, msg_key string, value binary, broker_time timestamp"
    parts = [[record(0, 0, 61_000), record(1, 1, 1_000)], [record(2, 1, 2_000), record(3, 1, 7_000)]]
    for by_partition, want in ((True, [("a", 2, 0)]), (False, [("a", 1, 0)])):
        work = new_work_dir(spark, "whole-job")
        for number, rows in enumerate(parts):
            ClickJob(work, by_partition=by_partition)(spark.createDataFrame(rows, schema), number)
        assert rows_of(read_count_lines(spark, f"{work}/counts").select("articleId", "count", "windowStart")) == want


def test_new_clicks_join_open_windows_in_one_shuffle(spark):
    plans = []

    class Watched(ClickJob):
        def _close(self, table, counts, *rest):
            plans.append(counts._jdf.queryExecution().executedPlan().toString())
            return super()._close(table, counts, *rest)

    # Clicks made up for this test: one record read twice, one without a value and one without an article.
    def click(k, article, time):
        return (k, "t", 0, k, None, f'{{"articleId":{article},"eventTime":{time}}}'.encode(), None)

    first = [click(0, '"a"', 1_000), click(0, '"a"', 1_000), (1, "t", 0, 1, None, None, None), click(2, "null", 1_000)]
    schema = "ingest_seq long, topic string, kafka_partition int, kafka_offset long, msg_key string, value binary, broker_time timestamp"
    work = new_work_dir(spark, "whole-job")
    for number, rows in enumerate((first, [click(3, '"a"', 2_000), click(4, '"b"', 6_000)], [])):
        Watched(work)(spark.createDataFrame(rows, schema), number)
    assert rows_of(read_count_lines(spark, f"{work}/counts").select("articleId", "count", "windowStart")) == [("a", 3, 0)]
    assert rows_of(job_totals(spark, work)) == [("t", 0, 5, 6, 4, 2)]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1, 1]
