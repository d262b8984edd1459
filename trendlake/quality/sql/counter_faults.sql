-- uses: snapshots
WITH changes AS (
    SELECT *, lag(views) OVER (PARTITION BY video_id, region ORDER BY ingested_at) AS views_before
    FROM snapshots
)
SELECT region, ingested_at::DATE AS observed_on, count(*) AS steps,
       count(*) FILTER (views = views_before) AS stuck,
       count(*) FILTER (views BETWEEN 1 AND views_before - 1) AS fallen,
       count(*) FILTER (views <= 0) AS vanished, (stuck + fallen + vanished) * 100 / steps AS faulty_pct
FROM changes
WHERE views_before > 0
GROUP BY region, observed_on
