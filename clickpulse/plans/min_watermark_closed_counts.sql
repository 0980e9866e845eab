-- Windows closed by the minimum-over-partitions watermark.
WITH v AS (SELECT * FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
w AS (SELECT min(m) AS w FROM (SELECT max(eventTime) AS m FROM v GROUP BY source_partition))
SELECT articleId, count(*) AS "count", (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 AS windowEnd
FROM v
WHERE (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 <= (SELECT w FROM w)
GROUP BY articleId, windowStart
