-- uses: chart_entries
SELECT region, isodow(published)::INTEGER AS weekday, hour(published)::INTEGER AS publish_hour,
       count(*) AS videos, avg(days_trending) AS mean_days_trending,
       quantile_cont(peak_views, 0.5) AS median_peak_views
FROM chart_entries
WHERE published IS NOT NULL
GROUP BY ALL
