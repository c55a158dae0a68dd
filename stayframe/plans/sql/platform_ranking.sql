WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
), medians AS (
    SELECT query, target, count(*) AS n_samples, median(micros) / 1000 AS median_ms FROM samples GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY query ORDER BY median_ms))::INT AS rank,
       median_ms / nullif(min(median_ms) OVER (PARTITION BY query), 0) AS times_fastest
FROM medians
