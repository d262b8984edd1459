-- uses: trending_analytics, category_analytics, channel_analytics
WITH raw AS (
    SELECT count(ingested_at) AS readable,
           (epoch_us(TIMESTAMP '2024-02-12') - epoch_us(max(ingested_at))) / 3.6e9 AS age
    FROM parsed_rows
),
fact AS (
    SELECT count(*) AS n, count(*) FILTER (views NOT BETWEEN 0 AND 50000000000) AS strays,
           (n - count(title)) * 100 / nullif(n, 0) AS no_title,
           (n - count(channel_title)) * 100 / nullif(n, 0) AS no_channel
    FROM curated_statistics
),
nulls (table_name, column_name, n) AS (
    SELECT 'curated_statistics', unnest(['video_id', 'region', 'trending_date_parsed']),
           count(*) - unnest([count(video_id), count(region), count(trending_date_parsed)])
    FROM curated_statistics
    UNION ALL
    SELECT 'curated_reference_data', unnest(['id', 'region']), count(*) - unnest([count(id), count(region)])
    FROM curated_categories
    UNION ALL
    SELECT 'trending_analytics', unnest(['region', 'trending_date_parsed']),
           count(*) - unnest([count(region), count(trending_date_parsed)])
    FROM trending_analytics
    UNION ALL
    SELECT 'channel_analytics', unnest(['channel_title', 'region', 'rank_in_region']),
           count(*) - unnest([count(channel_title), count(region), count(rank_in_region)])
    FROM channel_analytics
    UNION ALL
    SELECT 'category_analytics', unnest(['region', 'category_name']),
           count(*) - unnest([count(region), count(category_name)])
    FROM category_analytics
),
results (table_name, column_name, check_type, observed, passed) AS (
    SELECT table_name, column_name, 'not_null', n::DOUBLE, n = 0 FROM nulls
    UNION ALL SELECT 'raw_statistics', '_ingestion_timestamp', 'has_timestamp', readable, readable > 0 FROM raw
    UNION ALL SELECT 'raw_statistics', '_ingestion_timestamp', 'freshness', age, age <= 48 IS TRUE FROM raw
    UNION ALL SELECT 'curated_statistics', '*', 'row_count', n, n >= 10 FROM fact
    UNION ALL SELECT 'curated_statistics', 'views', 'value_range', strays, strays = 0 FROM fact
    UNION ALL
    SELECT 'curated_statistics', 'title', 'null_percentage', no_title, no_title > 5 IS NOT TRUE FROM fact
    UNION ALL
    SELECT 'curated_statistics', 'channel_title', 'null_percentage', no_channel, no_channel > 5 IS NOT TRUE
    FROM fact
)
SELECT *, bool_and(passed) OVER () AS run_passed FROM results
