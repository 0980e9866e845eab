-- The archived topic once per record; the copy with the smallest ingest_seq wins.
SELECT topic, kafka_partition, kafka_offset,
       arg_min_null(msg_key, ingest_seq) AS msg_key, arg_min_null(value, ingest_seq) AS value,
       arg_min_null(broker_time, ingest_seq) AS broker_time,
       min(ingest_seq) AS first_seq, count(*) AS copies
FROM click_messages
GROUP BY topic, kafka_partition, kafka_offset
