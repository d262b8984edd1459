-- uses: tagged_statistics
WITH weeks AS (SELECT *, date_trunc('week', trending_date_parsed)::DATE AS week_start FROM tagged_statistics),
weekly AS (
    SELECT week_start, tag, count(DISTINCT video_id) AS videos
    FROM (SELECT *, unnest(tag_set) AS tag FROM weeks)
    GROUP BY ALL
),
gains AS (
    SELECT n.*, coalesce(p.videos, 0) AS previous_videos, n.videos - previous_videos AS gain
    FROM weekly n
    LEFT JOIN weekly p ON p.tag = n.tag AND p.week_start = n.week_start - 7
    WHERE n.week_start - 7 IN (SELECT week_start FROM weeks)
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag) AS gain_rank, tag,
       videos, previous_videos, gain
FROM gains
WHERE gain > 0
QUALIFY gain_rank <= 10
