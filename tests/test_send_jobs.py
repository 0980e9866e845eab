"""Jobs over the producers' journal, against SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import sends as operators
from clickpulse.plans import result_sql, sends
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import click_messages, producer_sends
from tests.oracle import assert_same_rows
from tests.test_message_jobs import decoded_view
from tests.test_stored_tables import rows_of

RECORDS = f"""
  WITH clocks AS ({result_sql("producer_clock_errors")}),
  records AS (
    SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingest_seq) = 1),
  sent AS (
    SELECT * FROM producer_sends QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY send_id) = 1)
"""
SPLIT = RECORDS + """
  SELECT r.ingest_seq, s.producer, eventTime, epoch_ms(broker_time) - eventTime, epoch_ms(s.sent_at) - eventTime, clock_ms,
         epoch_ms(broker_time) - epoch_ms(s.sent_at) + clock_ms
  FROM records r JOIN sent s USING (topic, kafka_partition, kafka_offset) LEFT JOIN clocks c ON c.producer = s.producer
  WHERE reason IS NULL"""
CORRECTED = RECORDS + """
  , timed AS (
    SELECT articleId, eventTime, eventTime - coalesce(clock_ms, 0) AS t
    FROM records r LEFT JOIN sent s USING (topic, kafka_partition, kafka_offset) LEFT JOIN clocks c ON c.producer = s.producer
    WHERE reason IS NULL)
  SELECT articleId, t - ((t % 5000) + 5000) % 5000 AS w, w + 5000, count(*),
         count(*) FILTER (eventTime - ((eventTime % 5000) + 5000) % 5000 <> t - ((t % 5000) + 5000) % 5000)
  FROM timed GROUP BY articleId, w"""


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", ["lost_click_resend", "producer_clock_errors"])
def test_matches_result_sql(spark, folder, name):
    assert_same_rows(getattr(sends, name)(spark, folder), folder, result_sql(name))


@pytest.mark.parametrize("job, sql", [(sends.click_delay_split, SPLIT), (sends.clock_corrected_counts, CORRECTED)])
def test_clock_jobs(spark, folder, job, sql):
    assert rows_of(job(spark, folder)) == sorted(decoded_view(folder).sql(sql).fetchall(), key=repr)


def test_resent_clicks_are_missing_no_more(spark, small_dir):
    topic, refused = (new_work_dir(spark, name) for name in ("topic", "refused"))
    lost = sends.lost_click_resend(spark, small_dir, topic, refused)
    resent = spark.read.parquet(topic)
    assert resent.count() == lost.agg(F.sum("copies")).first()[0] > 0 and spark.read.parquet(refused).count() == 0
    messages = click_messages(spark, small_dir)
    seq = F.monotonically_increasing_id() + 1_000_000_000
    arrived = resent.select(seq.alias("ingest_seq"), F.lit("clicks").alias("topic"), F.lit(99).alias("kafka_partition"),
                            seq.alias("kafka_offset"), F.col("key").alias("msg_key"), "value",
                            F.current_timestamp().alias("broker_time"))
    assert operators.lost_clicks(producer_sends(spark, small_dir), messages.union(arrived)).count() == 0


def test_one_record_too_large_is_listed_and_the_others_go_out(spark):
    records = spark.createDataFrame([("a", b"x" * 50), (None, None), ("b", b"x" * 200)], "msg_key string, value binary")
    sent, refused = operators.split_by_size(records, most_bytes=100)
    assert sent.count() == 2
    assert [(r["msg_key"], r["error"]) for r in refused.collect()] == [("b", "record of 201 bytes is larger than 100")]
