-- uses: pull_outcomes
SELECT run_ts, strftime(run_ts, '%Y%m%d_%H%M%S') AS ingestion_id, count(*) AS attempts,
       count(*) FILTER (outcome = 'succeeded') AS succeeded,
       count(*) FILTER (outcome = 'trending_failed') AS failed_trending,
       count(*) FILTER (outcome LIKE 'categories%') AS failed_categories,
       coalesce(string_agg(DISTINCT region, ',' ORDER BY region) FILTER (outcome <> 'succeeded'), '')
           AS failed_regions,
       sum(videos)::BIGINT AS videos, bool_or(outcome = 'succeeded') AS run_ok
FROM pull_outcomes
GROUP BY run_ts
