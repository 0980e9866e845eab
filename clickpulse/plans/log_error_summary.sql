-- Warning and error lines per host, level and first line with digits masked.
SELECT host, level, regexp_replace(regexp_extract(message, '^[^\r\n]*'), '[0-9]', '#', 'g') AS head,
       count(*) AS lines, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM job_log_lines
WHERE level IN ('WARN', 'ERROR')
GROUP BY ALL
