-- Keyed event-topic records; events without an article are skipped.
SELECT seq, articleId AS key,
       '{"articleId":' || to_json(articleId) || ',"action":' || coalesce(to_json(action), 'null')
       || ',"eventTime":' || coalesce(CAST(eventTime AS VARCHAR), 'null') || '}' AS value
FROM click_events
WHERE articleId IS NOT NULL
