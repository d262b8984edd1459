-- uses: snapshots
WITH seen AS (
    SELECT video_id, ingested_at, first(title ORDER BY region) AS title
    FROM snapshots
    WHERE title IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY ingested_at) AS changed
    FROM seen
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY video_id ORDER BY ingested_at) AS version_no FROM marked
)
SELECT video_id, version_no, title, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY video_id, version_no, title
