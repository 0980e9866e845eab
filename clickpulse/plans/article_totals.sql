-- Valid clicks per article with the first and last click time.
SELECT articleId, count(*) AS clicks, min(eventTime) AS first_ms, max(eventTime) AS last_ms
FROM click_events
WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999
GROUP BY articleId
