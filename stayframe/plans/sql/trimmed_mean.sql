WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
)
SELECT run_id, query, target,
       CASE WHEN count(*) > 2 THEN list_avg(list_sort(list(micros))[2:-2]) ELSE avg(micros) END / 1000 AS trimmed_ms
FROM samples GROUP BY run_id, query, target
