-- uses: trending_analytics
SELECT region, trending_date_parsed, total_videos, total_views, avg_engagement_rate
FROM trending_analytics
ORDER BY trending_date_parsed DESC, region
LIMIT 20
