-- uses: trending_analytics
SELECT d.region, d.trending_date_parsed, d.total_views, p.total_views AS views_previous_day,
       (d.total_views - p.total_views) / nullif(p.total_views, 0) AS growth
FROM trending_analytics d
LEFT JOIN trending_analytics p ON p.region = d.region AND p.trending_date_parsed = d.trending_date_parsed - 1
