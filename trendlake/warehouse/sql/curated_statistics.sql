-- The fact.
-- uses: fact_candidates
SELECT * EXCLUDE (ingested_at, loaded_at, precedence)
FROM fact_candidates
QUALIFY precedence = min(precedence) OVER (PARTITION BY video_id, region, trending_date_parsed)
