WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
), runs AS (
    SELECT run_id, query, target, avg(micros) / 1000 AS mean_ms, min(started_at) AS started_at
    FROM samples GROUP BY ALL
)
SELECT run_id, query, target, mean_ms, median(mean_ms) OVER just_before AS baseline_ms,
       mean_ms / nullif(baseline_ms, 0) AS slowdown
FROM runs
WINDOW just_before AS (PARTITION BY query, target ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
