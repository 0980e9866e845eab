-- Events recovered from whole tap log lines.
WITH m AS (
  SELECT line_id, host, logged_at,
         regexp_extract(message, '^Received event: ArticleId: (.*), Action: (.*?), EventTime: (-?[0-9]+)$',
                        ['a', 'b', 'n'], 's') AS g
  FROM job_log_lines
  WHERE regexp_full_match(message, 'Received event: ArticleId: (.*), Action: (.*?), EventTime: (-?[0-9]+)', 's'))
SELECT line_id, host, logged_at, nullif(g.a, 'null') AS articleId, nullif(g.b, 'null') AS action,
       TRY_CAST(g.n AS BIGINT) AS eventTime
FROM m
