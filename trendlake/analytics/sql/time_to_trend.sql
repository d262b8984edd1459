-- uses: chart_entries
SELECT region, category_name, count(*) AS videos, avg(delay) AS mean_days,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.9) AS p90_days,
       count(*) FILTER (delay <= 1) / count(*) AS within_one_day
FROM (SELECT *, debut - published::DATE AS delay FROM chart_entries)
WHERE delay >= 0
GROUP BY ALL
