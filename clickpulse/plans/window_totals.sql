-- Valid clicks and distinct articles per 5-second window.
SELECT (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 AS windowEnd, count(*) AS clicks,
       count(DISTINCT articleId) AS articles
FROM click_events
WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999
GROUP BY windowStart
