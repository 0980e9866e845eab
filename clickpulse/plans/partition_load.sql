-- Records per partition, their share, and the dominant key of each partition.
WITH r AS (
  SELECT topic, kafka_partition, kafka_offset, arg_min_null(msg_key, ingest_seq) AS msg_key
  FROM click_messages GROUP BY topic, kafka_partition, kafka_offset),
k AS (SELECT kafka_partition, msg_key, count(*) AS n FROM r GROUP BY kafka_partition, msg_key),
top AS (
  SELECT kafka_partition, msg_key AS top_key, n AS top_records,
         row_number() OVER (PARTITION BY kafka_partition ORDER BY n DESC, msg_key) AS rk
  FROM k WHERE msg_key IS NOT NULL)
SELECT p.kafka_partition, p.records, p.records / (SELECT count(*) FROM r) AS share,
       t.top_key, t.top_records, p.null_keys
FROM (SELECT kafka_partition, count(*) AS records,
             count(*) FILTER (WHERE msg_key IS NULL) AS null_keys
      FROM r GROUP BY kafka_partition) p
LEFT JOIN top t ON t.kafka_partition = p.kafka_partition AND t.rk = 1
