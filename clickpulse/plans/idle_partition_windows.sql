-- Windows with clicks that the slowest partition's watermark holds open at the end
-- although the fastest partition has passed their end.
WITH v AS (SELECT * FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
p AS (SELECT source_partition, max(eventTime) AS wm FROM v GROUP BY source_partition),
b AS (SELECT (SELECT max(wm) FROM p) AS fastest,
             (SELECT min(wm) FROM p) AS slow_wm,
             (SELECT min(source_partition) FROM p WHERE wm = (SELECT min(wm) FROM p)) AS slow_p),
w AS (SELECT (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, count(*) AS clicks FROM v GROUP BY 1)
SELECT w.windowStart, w.windowStart + 5000 AS windowEnd, w.clicks,
       (SELECT count(*) FROM p WHERE p.wm < w.windowStart + 5000) AS lagging_partitions,
       b.slow_p AS slowest_partition, b.slow_wm AS slowest_watermark,
       b.fastest - (w.windowStart + 5000) AS wait_ms
FROM w, b
WHERE w.windowStart + 5000 > b.slow_wm AND w.windowStart + 5000 <= b.fastest
