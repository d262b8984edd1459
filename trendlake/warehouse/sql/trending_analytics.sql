-- uses: curated_statistics
SELECT region, trending_date_parsed, count(DISTINCT video_id) AS total_videos,
       sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments,
       avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio
FROM curated_statistics
GROUP BY ALL
