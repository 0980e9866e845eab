-- Counts recovered from aggregation log lines holding a whole count object.
WITH b AS (
  SELECT line_id, host, substr(message, 14) AS body
  FROM job_log_lines WHERE starts_with(message, 'Aggregation: ') AND json_valid(substr(message, 14)))
SELECT line_id, host, body ->> '$.articleId' AS articleId,
       CAST(body -> '$.count' AS BIGINT) AS "count",
       CAST(body -> '$.windowStart' AS BIGINT) AS windowStart,
       CAST(body -> '$.windowEnd' AS BIGINT) AS windowEnd
FROM b
WHERE json_type(body, '$.articleId') = 'VARCHAR'
  AND json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
  AND json_type(body, '$.windowStart') IN ('BIGINT', 'UBIGINT')
  AND json_type(body, '$.windowEnd') IN ('BIGINT', 'UBIGINT')
