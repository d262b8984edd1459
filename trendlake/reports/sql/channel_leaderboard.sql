-- uses: channel_analytics
SELECT channel_title, region, rank_in_region, total_views, avg_engagement_rate
FROM channel_analytics
WHERE region = 'us'
