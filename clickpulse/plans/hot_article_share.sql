-- Per 5-second window: clicks, the top article (ties to the smallest id) and its share.
WITH c AS (
  SELECT (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, articleId, count(*) AS n
  FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY n DESC, articleId) AS rk,
             sum(n) OVER (PARTITION BY windowStart) AS clicks FROM c)
SELECT windowStart, windowStart + 5000 AS windowEnd, CAST(clicks AS BIGINT) AS clicks,
       articleId AS top_article, n AS top_clicks, n / clicks AS top_share
FROM r WHERE rk = 1
