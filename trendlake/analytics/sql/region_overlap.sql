-- uses: chart_entries
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY region) AS region_videos FROM chart_entries)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_videos,
       count(*) / (max(a.region_videos + b.region_videos) - count(*)) AS jaccard,
       count(*) FILTER (a.debut < b.debut) AS a_first, count(*) FILTER (a.debut > b.debut) AS b_first,
       count(*) FILTER (a.debut = b.debut) AS same_day, avg(b.debut - a.debut) AS mean_lag_days
FROM sized a
JOIN sized b ON a.video_id = b.video_id AND a.region < b.region
GROUP BY ALL
