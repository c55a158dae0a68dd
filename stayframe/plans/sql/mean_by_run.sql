WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
)
SELECT run_id, query, target, avg(micros) / 1000 AS mean_ms,
       (sum(result_count) // nullif(count(result_count), 0))::BIGINT AS mean_result_count
FROM samples GROUP BY ALL
