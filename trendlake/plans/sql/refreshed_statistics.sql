-- The fact after two refreshes, with category names.
-- uses: fact_candidates, curated_categories
SELECT f.*, coalesce(d.category_name, 'Unknown') AS category_name
FROM fact_candidates f
LEFT JOIN curated_categories d ON d.id = f.category_id AND d.region = f.region
WHERE loaded_at < TIMESTAMPTZ '2024-01-29 12:00:00+00'
   OR ingested_at > (
       SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01')
       FROM fact_candidates
       WHERE loaded_at < TIMESTAMPTZ '2024-01-29 12:00:00+00'
   )
QUALIFY precedence = min(precedence) OVER (PARTITION BY video_id, f.region, trending_date_parsed)
