WITH records AS (
  SELECT topic, kafka_partition, kafka_offset, arg_min(broker_time, ingest_seq) AS broker_time FROM click_messages GROUP BY ALL),
found AS (
  SELECT c.commit_id, coalesce(max(r.kafka_offset) + 1, 0) AS end_offset,
    arg_min(r.broker_time, r.kafka_offset) FILTER (r.kafka_offset >= c.committed_offset) AS next_time
  FROM offset_commits c LEFT JOIN records r
    ON r.topic = c.topic AND r.kafka_partition = c.kafka_partition AND r.broker_time <= c.committed_at
  GROUP BY c.commit_id)
SELECT commit_id, group_id, kafka_partition, committed_at, committed_offset, end_offset,
  end_offset - committed_offset AS lag, epoch_ms(committed_at) - epoch_ms(next_time) AS behind_ms
FROM offset_commits JOIN found USING (commit_id)
