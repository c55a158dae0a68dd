WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
), runs AS (
    SELECT run_id, query, target, avg(micros) / 1000 AS mean_ms, min(started_at) AS started_at
    FROM samples GROUP BY ALL
)
SELECT p.query, p.target, count(*) AS n_runs, avg(p.mean_ms) AS plain_ms, avg(i.mean_ms) AS indexed_ms,
       plain_ms / nullif(indexed_ms, 0) AS speedup
FROM runs p JOIN runs i ON i.run_id = p.run_id AND i.target = p.target AND i.query = p.query || ' Index'
GROUP BY p.query, p.target
