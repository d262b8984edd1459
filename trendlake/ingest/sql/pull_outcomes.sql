-- uses: clean_pulls
SELECT t.pull_id, t.run_ts, t.region,
       CASE
           WHEN t.error IS NOT NULL THEN 'trending_failed'
           WHEN c.pull_id IS NULL THEN 'categories_missing'
           WHEN c.error IS NOT NULL THEN 'categories_failed'
           ELSE 'succeeded'
       END AS outcome,
       coalesce(t.error, c.error) AS error,
       if(t.error IS NULL, t.item_count, 0) AS videos,
       if(outcome = 'succeeded', c.item_count, 0) AS categories
FROM clean_pulls t
LEFT JOIN clean_pulls c ON c.pull_id = t.pull_id AND c.dataset = 'categories'
WHERE t.dataset = 'statistics'
