-- uses: channel_analytics
SELECT channel_title, region, total_views, avg_engagement_rate, rank_in_region
FROM channel_analytics
WHERE rank_in_region <= 10
ORDER BY region, rank_in_region
LIMIT 50
