-- Each article's 5-second count, its count in the window just before (0 if none) and the change.
WITH v AS (SELECT * FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
c AS (SELECT articleId, (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, count(*) AS "count" FROM v GROUP BY 1, 2)
SELECT c.articleId, c.windowStart, c.windowStart + 5000 AS windowEnd, c."count",
       coalesce(p."count", 0) AS previous, c."count" - coalesce(p."count", 0) AS change
FROM c LEFT JOIN c AS p ON p.articleId = c.articleId AND p.windowStart = c.windowStart - 5000
