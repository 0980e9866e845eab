-- On-time counts when the watermark trails the largest seen time by 10 s.
WITH v AS (SELECT seq, articleId, eventTime FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
m AS (SELECT *, max(eventTime) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v)
SELECT articleId, count(*) AS "count", (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 AS windowEnd
FROM m
WHERE seen IS NULL OR seen - 10000 < (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000
GROUP BY articleId, windowStart
