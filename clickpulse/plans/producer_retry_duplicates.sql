-- Payloads held at two or more offsets of a partition under one key.
WITH r AS (
  SELECT topic, kafka_partition, kafka_offset,
         arg_min_null(msg_key, ingest_seq) AS msg_key, arg_min_null(value, ingest_seq) AS value
  FROM click_messages GROUP BY topic, kafka_partition, kafka_offset)
SELECT kafka_partition, msg_key, value, count(DISTINCT kafka_offset) AS offsets,
       min(kafka_offset) AS first_offset
FROM r WHERE value IS NOT NULL
GROUP BY kafka_partition, msg_key, value
HAVING count(DISTINCT kafka_offset) >= 2
