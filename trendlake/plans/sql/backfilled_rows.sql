-- uses: curated_statistics, merged_statistics
SELECT video_id, region, trending_date_parsed, if(stored.views IS NULL, 'insert', 'update') AS change_type,
       stored.views AS old_views, whole.views AS new_views,
       earlier.instant AS old_ingested, later.instant AS new_ingested
FROM curated_statistics whole
LEFT JOIN merged_statistics stored USING (video_id, region, trending_date_parsed)
LEFT JOIN instants earlier ON earlier.text = stored._ingestion_timestamp
JOIN instants later ON later.text = whole._ingestion_timestamp
WHERE earlier.instant IS NULL OR later.instant > earlier.instant
