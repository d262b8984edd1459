-- uses: valid_rows
WITH videos AS (
    SELECT region, date_trunc('hour', ingested_at) AS hour_start, video_id,
           count(DISTINCT ingested_at) AS seen, max(views) AS views
    FROM valid_rows
    WHERE source = 'api_v3'
    GROUP BY ALL
)
SELECT region, hour_start, count(*) AS videos, sum(seen)::BIGINT AS sightings, sum(views)::BIGINT AS total_views
FROM videos
GROUP BY ALL
