-- Every raw row with its clean region, ingestion instant and trending day.
-- uses: instants
SELECT r.* REPLACE (lower(regexp_replace(region, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS region),
       ingestion.instant AS ingested_at,
       CASE
           WHEN source = 'api_v3' THEN trending.instant::DATE
           WHEN source = 'historical' AND regexp_full_match(trending_date_raw, '\d\d\.\d\d?\.\d\d?')
               THEN try_strptime(trending_date_raw, '%y.%d.%m')::DATE
       END AS trending_date_parsed
FROM raw_statistics r
LEFT JOIN instants ingestion ON ingestion.text = r._ingestion_timestamp
LEFT JOIN instants trending ON trending.text = r.trending_date_raw
