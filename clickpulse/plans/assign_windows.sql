-- Valid click events with their 5-second window bounds.
SELECT seq, articleId, eventTime, make_timestamp(eventTime * 1000) AS event_ts,
       (eventTime - ((eventTime % 5000) + 5000) % 5000) AS windowStart, (eventTime - ((eventTime % 5000) + 5000) % 5000) + 5000 AS windowEnd
FROM click_events
WHERE articleId IS NOT NULL AND eventTime IS NOT NULL AND (action IS NULL OR action = 'CLICK') AND eventTime BETWEEN -62135596800000 AND 253402300799999
