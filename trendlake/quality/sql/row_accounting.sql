-- uses: parsed_rows
WITH classified AS (
    SELECT *, CASE
                  WHEN ingested_at > TIMESTAMP '1970-01-01' IS NOT TRUE THEN 'bad_ingestion_time'
                  WHEN coalesce(video_id, '') = '' THEN 'no_video_id'
                  WHEN source NOT IN ('api_v3', 'historical') THEN 'unknown_source'
                  WHEN trending_date_parsed IS NULL THEN 'bad_trending_date'
              END AS reason
    FROM parsed_rows
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY reason, video_id, region, trending_date_parsed) AS place FROM classified
)
SELECT region, coalesce(reason, if(place = 1, 'kept', 'superseded')) AS outcome, count(*) AS row_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY region) AS share_pct
FROM numbered
GROUP BY region, outcome
