-- Each source partition's watermark and its distance to the fastest partition.
WITH p AS (
  SELECT source_partition, max(eventTime) AS max_event_time, count(*) AS events
  FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999 GROUP BY source_partition)
SELECT source_partition, max_event_time, events,
       (SELECT max(max_event_time) FROM p) - max_event_time AS trail_ms
FROM p
