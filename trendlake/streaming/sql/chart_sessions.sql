-- uses: valid_rows
WITH seen AS (
    SELECT video_id, region, ingested_at, max(views) AS views,
           lag(ingested_at) OVER (PARTITION BY video_id, region ORDER BY ingested_at) AS seen_before
    FROM valid_rows
    WHERE source = 'api_v3'
    GROUP BY video_id, region, ingested_at
),
numbered AS (
    SELECT *, count(*) FILTER (ingested_at > seen_before + INTERVAL 90 MINUTE)
                  OVER (PARTITION BY video_id, region ORDER BY ingested_at) AS stay
    FROM seen
)
SELECT video_id, region, min(ingested_at) AS session_start, max(ingested_at) AS session_end,
       count(*) AS sightings, max(views) AS peak_views
FROM numbered
GROUP BY video_id, region, stay
