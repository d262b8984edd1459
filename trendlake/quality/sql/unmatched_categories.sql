-- uses: curated_statistics, curated_categories
SELECT f.region, category_id,
       CASE
           WHEN d.id IS NOT NULL THEN 'null_name'
           WHEN category_id IN (SELECT id FROM curated_categories) THEN 'other_region_only'
           ELSE 'unknown_id'
       END AS reason,
       count(*) AS fact_rows, count(DISTINCT video_id) AS videos, sum(views)::BIGINT AS total_views,
       min(trending_date_parsed) AS first_day, max(trending_date_parsed) AS last_day
FROM curated_statistics f
LEFT JOIN curated_categories d ON d.id = f.category_id AND d.region = f.region
WHERE category_id IS NOT NULL AND category_name IS NULL
GROUP BY f.region, category_id, d.id
