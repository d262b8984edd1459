-- Each table is turned into one row per cell, so that rules can be joined to their columns.
-- uses: curated_statistics
WITH records (table_name, content) AS (
    SELECT 'raw_statistics', to_json(t) FROM raw_statistics t
    UNION ALL SELECT 'raw_reference_data', to_json(t) FROM raw_reference_data t
    UNION ALL SELECT 'curated_statistics', to_json(t) FROM curated_statistics t
),
known (table_name, text_columns, number_columns) AS (
    VALUES (
        'raw_statistics',
        ['video_id', 'title', 'channel_title', 'category_id', 'publish_time', 'trending_date_raw', 'tags',
         'description', 'region', 'source', '_ingestion_timestamp', '_source_file', 'loaded_at'],
        ['views', 'likes', 'dislikes', 'comment_count']
    ), (
        'raw_reference_data',
        ['id', 'title', 'region', 'source', '_ingestion_timestamp', '_source_file', 'loaded_at'],
        []
    ), (
        'curated_statistics',
        ['video_id', 'title', 'channel_title', 'category_id', 'publish_time', 'region', 'source',
         'trending_date_parsed', 'tags', 'description', '_ingestion_timestamp', '_source_file'],
        ['views', 'likes', 'dislikes', 'comment_count', 'like_ratio', 'engagement_rate']
    )
),
counts AS (
    SELECT rule_name, count(content) AS n, count(content) - count(cell) AS nulls,
           count(*) FILTER (try_cast(cell AS DOUBLE) < min_value OR try_cast(cell AS DOUBLE) > max_value) AS strays
    FROM (SELECT *, content ->> column_name AS cell FROM quality_rules LEFT JOIN records USING (table_name))
    GROUP BY rule_name
),
results AS (
    SELECT rule_name,
           CASE
               WHEN check_type = 'row_count' THEN text_columns IS NOT NULL
               WHEN check_type = 'value_range' THEN list_contains(number_columns, column_name)
               WHEN check_type IN ('not_null', 'null_percentage')
                   THEN list_contains(text_columns || number_columns, column_name)
           END IS TRUE AS usable,
           CASE
               WHEN NOT usable THEN NULL
               WHEN check_type = 'row_count' THEN n
               WHEN check_type = 'not_null' THEN nulls
               WHEN check_type = 'null_percentage' THEN nulls * 100 / nullif(n, 0)
               ELSE strays
           END AS observed,
           CASE check_type
               WHEN 'row_count' THEN n < min_value OR n > max_value
               WHEN 'null_percentage' THEN observed > coalesce(threshold, 5)
               ELSE observed > 0
           END AS failed,
           CASE WHEN NOT usable THEN 'error' WHEN failed THEN 'fail' ELSE 'pass' END AS status
    FROM quality_rules
    JOIN counts USING (rule_name)
    LEFT JOIN known USING (table_name)
)
SELECT rule_name, status, observed, bool_and(status = 'pass') OVER () AS run_passed FROM results
