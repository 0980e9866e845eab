WITH records AS (
  SELECT topic, kafka_partition, kafka_offset, epoch_ms(arg_min(broker_time, ingest_seq)) AS broker FROM click_messages GROUP BY ALL),
bounds AS (
  SELECT producer, count(*) AS receipts, max(epoch_ms(sent_at) - broker) AS low_ms, min(epoch_ms(acked_at) - broker) AS high_ms
  FROM producer_sends JOIN records USING (topic, kafka_partition, kafka_offset) WHERE acked_at IS NOT NULL GROUP BY producer)
SELECT *, CASE WHEN low_ms > high_ms THEN NULL WHEN low_ms > 0 THEN low_ms WHEN high_ms < 0 THEN high_ms ELSE 0 END AS clock_ms
FROM bounds
