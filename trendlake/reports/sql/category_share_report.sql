-- uses: category_analytics
SELECT label AS region, category_name, sum(total_views)::BIGINT AS total_views,
       sum(total_videos)::BIGINT AS total_videos, avg(view_share_pct) AS category_view_share
FROM category_analytics, unnest([region, 'ALL']) AS r (label)
GROUP BY label, category_name
