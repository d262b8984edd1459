-- uses: trending_analytics
WITH days AS (
    SELECT trending_date_parsed, sum(total_views)::BIGINT AS total_views FROM trending_analytics GROUP BY ALL
)
SELECT d.*, p.total_views AS views_previous_day,
       (d.total_views - p.total_views) / nullif(p.total_views, 0) AS growth
FROM days d
LEFT JOIN days p ON p.trending_date_parsed = d.trending_date_parsed - 1
