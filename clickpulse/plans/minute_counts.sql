-- Valid clicks per article and one-minute window.
SELECT articleId, count(*) AS "count",
       eventTime - ((eventTime % 60000) + 60000) % 60000 AS windowStart,
       eventTime - ((eventTime % 60000) + 60000) % 60000 + 60000 AS windowEnd
FROM click_events
WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999
GROUP BY articleId, windowStart
