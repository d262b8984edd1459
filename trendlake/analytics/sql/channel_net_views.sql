-- uses: curated_statistics
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY channel_title, video_id ORDER BY views DESC) AS place
    FROM curated_statistics
    WHERE channel_title IS NOT NULL
)
SELECT channel_title, count(DISTINCT video_id) AS videos, count(DISTINCT region) AS regions,
       (sum(views) FILTER (place = 1))::BIGINT AS net_views, sum(views)::BIGINT AS summed_views,
       summed_views / nullif(net_views, 0) AS inflation,
       row_number() OVER (ORDER BY net_views DESC, channel_title) AS world_rank
FROM placed
GROUP BY channel_title
