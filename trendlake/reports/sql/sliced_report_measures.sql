-- uses: views_day_over_day
SELECT d.*,
       dense_rank() OVER (PARTITION BY trending_date_parsed ORDER BY round(avg_engagement_rate, 9) DESC)
           AS engagement_rank
FROM views_day_over_day d
JOIN trending_analytics USING (region, trending_date_parsed)
QUALIFY region IN ('us', 'in', 'kr', 'mx') AND trending_date_parsed BETWEEN '2024-01-15' AND '2024-02-04'
