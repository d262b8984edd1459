-- uses: trending_analytics
SELECT week, region, avg(avg_engagement_rate) AS average_engagement_rate,
       dense_rank() OVER (PARTITION BY week ORDER BY round(avg(avg_engagement_rate), 9) DESC) AS engagement_rank
FROM trending_analytics, unnest([date_trunc('week', trending_date_parsed)::DATE::VARCHAR, 'ALL']) AS w (week)
GROUP BY week, region
