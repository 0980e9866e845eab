-- 5-second article counts as compact JSON records.
SELECT articleId, windowStart,
       '{"articleId":' || to_json(articleId) || ',"count":' || "count"
       || ',"windowStart":' || windowStart || ',"windowEnd":' || windowEnd || '}' AS value
FROM (
  SELECT articleId, count(*) AS "count", (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 AS windowEnd
  FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999 GROUP BY articleId, windowStart)
