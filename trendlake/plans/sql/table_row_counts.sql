-- uses: trending_analytics, category_analytics, channel_analytics
SELECT *, row_count > 0 AS has_rows
FROM (
    SELECT 'raw' AS layer, 'raw_statistics' AS table_name, count(*) AS row_count FROM raw_statistics
    UNION ALL SELECT 'raw', 'raw_reference_data', count(*) FROM raw_reference_data
    UNION ALL SELECT 'curated', 'curated_statistics', count(*) FROM curated_statistics
    UNION ALL SELECT 'curated', 'curated_reference_data', count(*) FROM curated_categories
    UNION ALL SELECT 'enriched', 'trending_analytics', count(*) FROM trending_analytics
    UNION ALL SELECT 'enriched', 'category_analytics', count(*) FROM category_analytics
    UNION ALL SELECT 'enriched', 'channel_analytics', count(*) FROM channel_analytics
)
