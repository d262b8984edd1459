-- uses: trending_analytics
WITH calendar AS (
    SELECT unnest(generate_series(min(trending_date_parsed), max(trending_date_parsed), INTERVAL 1 DAY))::DATE
               AS trending_date_parsed,
           list(DISTINCT region) AS regions
    FROM trending_analytics
)
SELECT region, trending_date_parsed, coalesce(total_videos, 0) AS row_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < 10 THEN 'low' ELSE 'pass' END AS status
FROM (SELECT unnest(regions) AS region, trending_date_parsed FROM calendar)
LEFT JOIN trending_analytics USING (region, trending_date_parsed)
