WITH clicks AS (
  SELECT arg_min({'k': msg_key, 'v': value}, send_id) AS r, min(sent_at) AS sent_at
  FROM producer_sends GROUP BY click_no HAVING count(kafka_offset) = 0),
records AS (
  SELECT topic, kafka_partition, kafka_offset, arg_min({'k': msg_key, 'v': value}, ingest_seq) AS r FROM click_messages GROUP BY ALL),
unclaimed AS (SELECT * FROM records ANTI JOIN producer_sends USING (topic, kafka_partition, kafka_offset))
SELECT r.k AS msg_key, r.v AS value, CAST(sum(n) AS BIGINT) AS copies, min(sent_at) AS first_sent_at
FROM (SELECT r, 1 AS n, sent_at FROM clicks UNION ALL SELECT r, -1, NULL FROM unclaimed)
GROUP BY ALL HAVING sum(n) > 0
