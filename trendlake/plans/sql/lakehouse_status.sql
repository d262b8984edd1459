-- Keys are never null by construction, so only the fact's count, null share and range rules can fail.
-- uses: refreshed_channels
SELECT 'curated_statistics' AS table_name, count(*) AS row_count, sum(views)::BIGINT AS total_views,
       (count(*) < 10)::BIGINT
           + ((count(*) - count(title)) * 20 > count(*))::BIGINT
           + ((count(*) - count(channel_title)) * 20 > count(*))::BIGINT
           + (count(*) FILTER (views NOT BETWEEN 0 AND 50000000000) > 0)::BIGINT AS failed_rules
FROM refreshed_statistics
UNION ALL
SELECT 'curated_reference_data', count(*), NULL, 0 FROM curated_categories
UNION ALL
SELECT 'trending_analytics', count(DISTINCT (region, trending_date_parsed)), sum(views)::BIGINT, 0
FROM refreshed_statistics
UNION ALL
SELECT 'category_analytics', count(DISTINCT (region, trending_date_parsed, category_id)), sum(views)::BIGINT, 0
FROM refreshed_statistics
WHERE category_id IS NOT NULL
UNION ALL
SELECT 'channel_analytics', count(*), sum(total_views)::BIGINT, 0 FROM refreshed_channels
