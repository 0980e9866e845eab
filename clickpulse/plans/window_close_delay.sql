WITH v AS (
  SELECT seq, source_partition, eventTime, eventTime - ((eventTime % 5000) + 5000) % 5000 AS windowStart FROM click_events
  WHERE articleId IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
firsts AS (SELECT source_partition, windowStart, min(seq) AS seq FROM v GROUP BY ALL),
passed AS (
  SELECT w.windowStart, p.source_partition, min(f.seq) AS seq
  FROM (SELECT DISTINCT windowStart FROM v) w CROSS JOIN (SELECT DISTINCT source_partition FROM v) p
  LEFT JOIN firsts f ON f.source_partition = p.source_partition AND f.windowStart > w.windowStart GROUP BY ALL),
bounds AS (
  SELECT windowStart, min(seq) AS first_seq, CASE WHEN count(seq) = count(*) THEN max(seq) END AS all_seq FROM passed GROUP BY ALL),
ranks AS (SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM (SELECT DISTINCT seq FROM v))
SELECT windowStart, windowStart + 5000 AS windowEnd, first_seq, all_seq, b.n - a.n AS delay_arrivals
FROM bounds LEFT JOIN ranks a ON a.seq = first_seq LEFT JOIN ranks b ON b.seq = all_seq
