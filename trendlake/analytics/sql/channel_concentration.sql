-- uses: channel_analytics
WITH shares AS (
    SELECT region, count(*) OVER whole AS n, sum(total_views) OVER whole AS total, total_views / total AS share,
           row_number() OVER (whole ORDER BY rank_in_region DESC) AS i, rank_in_region,
           sum(total_views) OVER (whole ORDER BY rank_in_region) AS so_far
    FROM channel_analytics
    WHERE total_views > 0
    WINDOW whole AS (PARTITION BY region)
)
SELECT region, n AS channels, total::BIGINT AS total_views,
       sum(share) FILTER (rank_in_region <= 10) AS top_ten_share, sum(share * share) AS hhi,
       min(rank_in_region) FILTER (2 * so_far >= total) AS channels_for_half,
       sum((2 * i - n - 1) * share) / n AS gini
FROM shares
GROUP BY region, n, total
