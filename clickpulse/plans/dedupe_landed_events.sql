-- One row per arrival sequence number.
SELECT DISTINCT seq, articleId, action, eventTime, source_partition FROM click_events
