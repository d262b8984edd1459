-- uses: curated_statistics
WITH anchored AS (
    SELECT video_id, region, views, trending_date_parsed AS d,
           d - (row_number() OVER (PARTITION BY video_id, region ORDER BY d))::INTEGER AS anchor
    FROM curated_statistics
)
SELECT video_id, region, row_number() OVER streaks AS streak_no, min(d) AS start_day, max(d) AS end_day,
       count(*) AS days, arg_min(views, d) AS start_views, arg_max(views, d) AS end_views,
       min(d) - lag(max(d)) OVER streaks - 1 AS days_away
FROM anchored
GROUP BY video_id, region, anchor
WINDOW streaks AS (PARTITION BY video_id, region ORDER BY anchor)
