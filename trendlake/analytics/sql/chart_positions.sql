-- uses: clean_pulls
WITH items AS (
    SELECT pull_id, unnest(response.items).id AS video_id, generate_subscripts(response.items, 1) AS place
    FROM trending_pulls
    WHERE error IS NULL
),
best AS (SELECT pull_id, video_id, min(place) AS place FROM items WHERE video_id <> '' GROUP BY ALL)
SELECT region, video_id, count(*) AS appearances, min(place) AS best_position, avg(place) AS mean_position,
       count(*) FILTER (place <= 10) AS top_ten_appearances,
       first(place ORDER BY run_ts, pull_id) AS first_position,
       last(place ORDER BY run_ts, pull_id) AS last_position
FROM best
JOIN clean_pulls USING (pull_id)
WHERE dataset = 'statistics'
GROUP BY ALL
