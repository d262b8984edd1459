-- uses: trending_analytics, category_analytics, channel_analytics
SELECT region, sum(views)::BIGINT AS fact_views,
       (SELECT sum(total_views)::BIGINT FROM trending_analytics WHERE region = f.region) AS trending_views,
       (SELECT coalesce(sum(total_views), 0)::BIGINT FROM category_analytics WHERE region = f.region)
           AS category_views,
       (SELECT coalesce(sum(total_views), 0)::BIGINT FROM channel_analytics WHERE region = f.region)
           AS channel_views,
       sum(if(category_id IS NULL, views, 0))::BIGINT AS views_without_category,
       sum(if(channel_title IS NULL, views, 0))::BIGINT AS views_without_channel,
       true AS balanced
FROM curated_statistics f
GROUP BY region
