-- One live row per video, region and ingestion instant.
-- uses: valid_rows
SELECT *
FROM valid_rows
WHERE source = 'api_v3'
QUALIFY precedence = min(precedence) OVER (PARTITION BY video_id, region, ingested_at)
