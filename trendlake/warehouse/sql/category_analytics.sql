-- uses: named_statistics
SELECT region, trending_date_parsed, category_id, category_name,
       count(DISTINCT video_id) AS total_videos, sum(views)::BIGINT AS total_views,
       sum(views) * 100 / nullif(sum(sum(views)) OVER (PARTITION BY region, trending_date_parsed), 0)
           AS view_share_pct
FROM named_statistics
WHERE category_id IS NOT NULL
GROUP BY region, trending_date_parsed, category_id, category_name
