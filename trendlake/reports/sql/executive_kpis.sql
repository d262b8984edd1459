-- uses: trending_analytics, category_analytics, channel_analytics
SELECT sum(total_views)::BIGINT AS total_trending_views, sum(total_likes)::BIGINT AS total_likes,
       sum(total_comments)::BIGINT AS total_comments, sum(total_videos)::BIGINT AS total_videos_tracked,
       avg(avg_engagement_rate) AS average_engagement_rate, avg(avg_like_ratio) AS average_like_ratio,
       (SELECT count(DISTINCT channel_title) FROM channel_analytics) AS total_active_channels,
       (SELECT count(DISTINCT category_name) FROM category_analytics) AS total_active_categories,
       count(DISTINCT region) AS total_regions_analyzed,
       coalesce(sum(total_views) / (SELECT sum(total_videos) FROM channel_analytics), 0)
           AS channel_views_per_video,
       avg(avg_engagement_rate) * avg(avg_like_ratio) * 10000 AS engagement_intensity_index
FROM trending_analytics
