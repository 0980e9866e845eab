-- Per source partition, runs of empty 5-second windows between two windows with valid clicks.
WITH v AS (SELECT * FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
a AS (SELECT DISTINCT source_partition, (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart FROM v),
g AS (SELECT source_partition, lag(windowStart) OVER (PARTITION BY source_partition ORDER BY windowStart) + 5000 AS silentFrom, windowStart AS silentTo FROM a)
SELECT source_partition, silentFrom, silentTo, (silentTo - silentFrom) // 5000 AS windows
FROM g WHERE silentTo > silentFrom
