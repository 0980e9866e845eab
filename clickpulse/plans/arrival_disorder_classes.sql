-- Every valid event classified by arrival order.
WITH v AS (SELECT seq, articleId, eventTime FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
m AS (SELECT *, max(eventTime) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v)
SELECT seq, articleId, eventTime,
       CASE WHEN seen >= (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 THEN 'late'
            WHEN seen > eventTime THEN 'out_of_order'
            ELSE 'in_order' END AS status,
       CASE WHEN seen > eventTime THEN seen - eventTime ELSE 0 END AS lag_ms
FROM m
