-- The valid rows with their ratios.
-- uses: valid_rows
SELECT video_id, title, channel_title, category_id, publish_time, region, source, trending_date_parsed, tags,
       views, likes, dislikes, comment_count, description,
       CASE WHEN views > 0 THEN likes / views ELSE 0 END AS like_ratio,
       CASE WHEN views > 0 THEN (likes::DOUBLE + comment_count) / views ELSE 0 END AS engagement_rate,
       _ingestion_timestamp, _source_file, ingested_at, loaded_at, precedence
FROM valid_rows
