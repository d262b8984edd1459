WITH widths (column_name, declared_width) AS (
    VALUES ('video_id', 50::BIGINT), ('title', 500), ('channel_title', 200), ('category_id', 10),
           ('publish_time', 50), ('trending_date_raw', 50), ('tags', 4000), ('description', 4000),
           ('region', 10), ('source', 50), ('_ingestion_timestamp', 50), ('_source_file', 500)
),
texts AS (
    SELECT _source_file AS origin, * EXCLUDE (views, likes, dislikes, comment_count, loaded_at) FROM raw_statistics
)
SELECT column_name, declared_width, max(strlen(text)) AS longest,
       count(*) FILTER (strlen(text) > declared_width) AS rows_over,
       count(DISTINCT origin) FILTER (strlen(text) > declared_width) AS files_over
FROM widths
LEFT JOIN (UNPIVOT texts ON COLUMNS(* EXCLUDE (origin)) INTO NAME column_name VALUE text) USING (column_name)
GROUP BY ALL
