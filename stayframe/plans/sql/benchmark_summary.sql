WITH samples AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM timing_samples WHERE ended_at >= started_at
)
SELECT run_id, query, target AS cloud_platform, count(*) AS n_samples,
       CASE WHEN query NOT IN ('Query 6', 'Query 6 Index') THEN avg(micros) / 1000
            WHEN count(*) > 2 THEN list_avg(list_sort(list(micros // 1000))[2:-2])
            ELSE avg(micros // 1000) END AS benchmark_milliseconds,
       (sum(result_count) // nullif(count(result_count), 0))::BIGINT AS mean_result_count
FROM samples GROUP BY run_id, query, target
