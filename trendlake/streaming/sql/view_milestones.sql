-- uses: valid_rows
SELECT video_id, milestone, ingested_at AS reached_at, region, views
FROM (SELECT *, unnest([100000, 1000000, 10000000])::BIGINT AS milestone FROM valid_rows)
WHERE source = 'api_v3' AND views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY ingested_at, region, views DESC) = 1
