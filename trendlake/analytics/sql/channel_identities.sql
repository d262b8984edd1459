-- uses: valid_rows
WITH RECURSIVE credits AS (
    SELECT DISTINCT video_id, channel_title
    FROM valid_rows
    WHERE channel_title IS NOT NULL AND regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')
),
links AS (
    SELECT DISTINCT a.channel_title, b.channel_title AS other FROM credits a JOIN credits b USING (video_id)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.channel_title, l.other FROM reachable r JOIN links l ON l.channel_title = r.other
)
SELECT r.channel_title, min(other) AS channel_key, count(DISTINCT other) AS group_titles,
       count(DISTINCT video_id) AS group_videos
FROM reachable r
JOIN credits c ON c.channel_title = r.other
GROUP BY ALL
