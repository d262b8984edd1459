-- The seven visuals for four regions and three weeks.
-- uses: trending_analytics, category_analytics, channel_analytics
WITH days AS (
    FROM trending_analytics
    WHERE region IN ('us', 'in', 'kr', 'mx') AND trending_date_parsed BETWEEN DATE '2024-01-15' AND DATE '2024-02-04'
),
categories AS (
    SELECT coalesce(region, 'ALL') AS region, category_name AS item, sum(total_views) AS total_views,
           sum(total_videos) AS total_videos, avg(view_share_pct) AS category_view_share
    FROM category_analytics
    WHERE region IN ('us', 'in', 'kr', 'mx') AND trending_date_parsed BETWEEN DATE '2024-01-15' AND DATE '2024-02-04'
    GROUP BY category_name, ROLLUP (category_analytics.region)
),
channels AS (
    SELECT region, channel_title AS item, total_views, avg_engagement_rate AS engagement_rate, rank_in_region
    FROM channel_analytics
    WHERE region IN ('us', 'in', 'kr', 'mx')
),
leaders AS (SELECT region, item, total_views FROM channels WHERE rank_in_region = 1),
visuals AS (
    SELECT 'executive_kpis' AS visual, sum(total_views) AS total_views, sum(total_videos) AS total_videos,
           avg(avg_engagement_rate) AS engagement_rate, (SELECT count(DISTINCT item) FROM channels) AS active_channels
    FROM days
    UNION ALL BY NAME
    SELECT 'region_overview' AS visual, region, sum(total_views) AS total_views,
           avg(avg_engagement_rate) AS engagement_rate
    FROM days GROUP BY region
    UNION ALL BY NAME
    SELECT 'daily_views_trend' AS visual, trending_date_parsed::VARCHAR AS item, sum(total_views) AS total_views
    FROM days GROUP BY item
    UNION ALL BY NAME
    SELECT 'category_share_report' AS visual, * FROM categories
    UNION ALL BY NAME
    SELECT 'top_performing_category' AS visual, region, item, total_views
    FROM categories QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_views DESC, item) = 1
    UNION ALL BY NAME
    SELECT 'top_channel_in_region' AS visual, * FROM leaders
    UNION ALL BY NAME
    SELECT 'top_channel_in_region' AS visual, item, sum(total_views) AS total_views
    FROM leaders WHERE item = (SELECT max(item) FROM leaders) GROUP BY item
    UNION ALL BY NAME
    SELECT 'channel_leaderboard' AS visual, * FROM channels
)
SELECT visual, coalesce(region, 'ALL') AS region, coalesce(item, '') AS item, total_views::BIGINT AS total_views,
       total_videos::BIGINT AS total_videos, engagement_rate, active_channels, category_view_share, rank_in_region
FROM visuals
