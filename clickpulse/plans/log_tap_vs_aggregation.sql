-- Keys where tapped events and logged aggregation counts disagree.
WITH t AS (
  SELECT line_id, host,
         nullif(regexp_extract(message, '^Received event: ArticleId: (.*), Action: (.*?), EventTime: (-?[0-9]+)$', 1, 's'), 'null') AS articleId,
         TRY_CAST(regexp_extract(message, '^Received event: ArticleId: (.*), Action: (.*?), EventTime: (-?[0-9]+)$', 3, 's') AS BIGINT) AS eventTime
  FROM job_log_lines
  WHERE regexp_full_match(message, 'Received event: ArticleId: (.*), Action: (.*?), EventTime: (-?[0-9]+)', 's')),
tapped AS (
  SELECT host, articleId, eventTime - ((eventTime % 5000) + 5000) % 5000 AS windowStart, count(*) AS tapped
  FROM t WHERE articleId IS NOT NULL AND eventTime IS NOT NULL GROUP BY ALL),
b AS (
  SELECT host, substr(message, 14) AS body
  FROM job_log_lines WHERE starts_with(message, 'Aggregation: ') AND json_valid(substr(message, 14))),
logged AS (
  SELECT host, body ->> '$.articleId' AS articleId, CAST(body -> '$.windowStart' AS BIGINT) AS windowStart,
         sum(CAST(body -> '$.count' AS BIGINT)) AS logged
  FROM b
  WHERE json_type(body, '$.articleId') = 'VARCHAR'
    AND json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
    AND json_type(body, '$.windowStart') IN ('BIGINT', 'UBIGINT')
    AND json_type(body, '$.windowEnd') IN ('BIGINT', 'UBIGINT')
  GROUP BY ALL)
SELECT host, articleId, windowStart, coalesce(tapped, 0) AS tapped, CAST(coalesce(logged, 0) AS BIGINT) AS logged
FROM tapped FULL JOIN logged USING (host, articleId, windowStart)
WHERE coalesce(tapped, 0) <> coalesce(logged, 0)
