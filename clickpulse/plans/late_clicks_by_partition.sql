-- Valid clicks per source partition and those the zero-delay rule makes late.
WITH v AS (SELECT seq, source_partition, eventTime FROM click_events WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999),
m AS (SELECT *, max(eventTime) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v)
SELECT source_partition, count(*) AS clicks,
       count(*) FILTER (WHERE seen >= (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000) AS late,
       count(*) FILTER (WHERE seen >= (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000) / count(*) AS late_share
FROM m GROUP BY source_partition
