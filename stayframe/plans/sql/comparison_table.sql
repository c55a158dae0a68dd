WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
), runs AS (
    SELECT run_id, query, target, avg(micros) / 1000 AS mean_ms, min(started_at) AS started_at
    FROM samples GROUP BY ALL
)
SELECT query, avg(mean_ms / 1000) FILTER (target = 'GCP') AS gcp_seconds,
       avg(mean_ms / 1000) FILTER (target = 'AWS') AS aws_seconds,
       avg(mean_ms / 1000) FILTER (target = 'Azure') AS azure_seconds
FROM runs GROUP BY query
