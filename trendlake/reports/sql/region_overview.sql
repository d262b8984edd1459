-- uses: trending_analytics, category_analytics, channel_analytics
SELECT region, sum(total_views)::BIGINT AS total_trending_views,
       sum(total_videos)::BIGINT AS total_videos_tracked, avg(avg_engagement_rate) AS average_engagement_rate,
       (SELECT count(*) FROM channel_analytics WHERE region = t.region) AS total_active_channels,
       (SELECT count(DISTINCT category_name) FROM category_analytics WHERE region = t.region)
           AS total_active_categories,
       coalesce(sum(total_views) / (SELECT sum(total_videos) FROM channel_analytics WHERE region = t.region), 0)
           AS channel_views_per_video
FROM trending_analytics t
GROUP BY region
