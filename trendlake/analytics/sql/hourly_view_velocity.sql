-- uses: snapshots
SELECT video_id, region, ingested_at AS observed_at, views,
       (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER entry)) / 3.6e9 AS hours_elapsed,
       views - lag(views) OVER entry AS views_gained, views_gained / hours_elapsed AS views_per_hour
FROM snapshots
WHERE views > 0
WINDOW entry AS (PARTITION BY video_id, region ORDER BY ingested_at)
