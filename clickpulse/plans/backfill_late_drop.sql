-- Valid events the zero-delay lateness rule keeps, in arrival order.
WITH v AS (SELECT seq, articleId, action, eventTime FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
m AS (SELECT *, max(eventTime) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v)
SELECT seq, articleId, action, eventTime FROM m
WHERE seen IS NULL OR seen < (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000
