-- 5-second article counts in the count record's text form.
SELECT articleId, windowStart,
       'ArticleClickCount {article_id=''' || articleId || ''', count=' || "count"
       || ', window_start=' || windowStart || ', window_end=' || windowEnd || '}' AS line
FROM (
  SELECT articleId, count(*) AS "count", (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 AS windowEnd
  FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999 GROUP BY articleId, windowStart)
