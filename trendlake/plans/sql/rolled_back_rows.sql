-- The fact rows that differ once two days of loads are left out.
-- uses: curated_statistics
WITH remaining AS (
    SELECT * EXCLUDE (ingested_at, loaded_at, precedence)
    FROM fact_candidates
    WHERE loaded_at < TIMESTAMPTZ '2024-01-08 12:00:00+00' OR loaded_at >= TIMESTAMPTZ '2024-01-10 12:00:00+00'
    QUALIFY precedence = min(precedence) OVER (PARTITION BY video_id, region, trending_date_parsed)
)
SELECT video_id, region, trending_date_parsed, if(remaining.views IS NULL, 'delete', 'restore') AS change_type,
       gone.views AS old_views, remaining.views AS new_views,
       gone._source_file AS old_source_file, remaining._source_file AS new_source_file
FROM (FROM curated_statistics EXCEPT FROM remaining) gone
LEFT JOIN remaining USING (video_id, region, trending_date_parsed)
