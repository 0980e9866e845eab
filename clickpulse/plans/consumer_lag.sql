-- Each group's latest committed position against the end of each partition.
WITH latest AS (
  SELECT group_id, kafka_partition,
         arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset
  FROM offset_commits GROUP BY group_id, kafka_partition),
offs AS (SELECT DISTINCT kafka_partition, kafka_offset FROM click_messages),
ends AS (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM offs GROUP BY kafka_partition)
SELECT l.group_id, l.kafka_partition, l.committed_offset,
       coalesce(e.end_offset, 0) AS end_offset,
       greatest(coalesce(e.end_offset, 0) - l.committed_offset, 0) AS lag,
       (SELECT count(*) FROM offs o
        WHERE o.kafka_partition = l.kafka_partition AND o.kafka_offset >= l.committed_offset) AS pending
FROM latest l LEFT JOIN ends e USING (kafka_partition)
