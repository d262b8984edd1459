-- uses: trending_analytics
SELECT label AS region, week, sum(total_views)::BIGINT AS total_trending_views,
       sum(total_likes)::BIGINT AS total_likes, sum(total_comments)::BIGINT AS total_comments,
       sum(total_videos)::BIGINT AS total_videos_tracked,
       avg(avg_engagement_rate) AS average_engagement_rate, avg(avg_like_ratio) AS average_like_ratio,
       avg(avg_engagement_rate) * avg(avg_like_ratio) * 10000 AS engagement_intensity_index,
       count(DISTINCT t.region) AS total_regions_analyzed
FROM trending_analytics t,
     unnest([region, 'ALL']) AS r (label),
     unnest([date_trunc('week', trending_date_parsed)::DATE::VARCHAR, 'ALL']) AS w (week)
GROUP BY label, week
