-- Per video and region: its debut, what its row of that day says, and its time and peak on the chart.
-- uses: named_statistics
SELECT video_id, region, trending_date_parsed AS debut, category_name, instant AS published,
       count(*) OVER entry AS days_trending, max(views) OVER entry AS peak_views
FROM named_statistics
LEFT JOIN instants ON text = publish_time
WINDOW entry AS (PARTITION BY video_id, region)
QUALIFY trending_date_parsed = min(trending_date_parsed) OVER entry
