-- uses: refreshed_statistics
SELECT channel_title, region, count(DISTINCT video_id) AS total_videos, sum(views)::BIGINT AS total_views,
       avg(engagement_rate) AS avg_engagement_rate,
       string_agg(DISTINCT category_name, ',' ORDER BY category_name) AS categories,
       row_number() OVER (PARTITION BY region ORDER BY sum(views) DESC, channel_title) AS rank_in_region
FROM refreshed_statistics
WHERE channel_title IS NOT NULL
GROUP BY channel_title, region
