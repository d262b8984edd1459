-- uses: channel_analytics
WITH leaders AS (SELECT region, channel_title, total_views FROM channel_analytics WHERE rank_in_region = 1)
SELECT * FROM leaders
UNION ALL
SELECT 'ALL', channel_title, sum(total_views)::BIGINT
FROM leaders
WHERE channel_title = (SELECT max(channel_title) FROM leaders)
GROUP BY channel_title
