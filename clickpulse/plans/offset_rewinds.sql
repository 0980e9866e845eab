-- Commits below the highest earlier commit of the same group and partition.
WITH m AS (
  SELECT *, max(committed_offset) OVER (
           PARTITION BY group_id, kafka_partition ORDER BY committed_at, commit_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM offset_commits)
SELECT commit_id, group_id, kafka_partition, committed_offset, high - committed_offset AS rewound_by
FROM m WHERE committed_offset < high
