-- Per 5-second window, the three most-clicked articles (ties by article id) and their share.
WITH v AS (SELECT * FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
c AS (SELECT articleId, (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, count(*) AS "count" FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY "count" DESC, articleId) AS rank,
             sum("count") OVER (PARTITION BY windowStart) AS clicks FROM c)
SELECT windowStart, windowStart + 5000 AS windowEnd, rank, articleId, "count", "count" / clicks AS share
FROM r WHERE rank <= 3
