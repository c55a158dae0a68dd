WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
)
SELECT run_id, query, target, rep, micros / 1000 AS ms, micros // 1000 AS whole_ms FROM samples
