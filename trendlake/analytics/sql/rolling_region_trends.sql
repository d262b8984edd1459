-- uses: trending_analytics
SELECT d.region, d.trending_date_parsed, count(DISTINCT f.trending_date_parsed) AS days_present,
       sum(views)::BIGINT AS views_7d, views_7d / days_present AS mean_daily_views,
       count(DISTINCT video_id) AS videos_7d, count(DISTINCT channel_title) AS channels_7d,
       if(views_7d > 0, sum(likes + comment_count) / views_7d, 0) AS engagement_7d
FROM trending_analytics d
JOIN curated_statistics f
    ON f.region = d.region AND d.trending_date_parsed - f.trending_date_parsed BETWEEN 0 AND 6
GROUP BY d.region, d.trending_date_parsed
