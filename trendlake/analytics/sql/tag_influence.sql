-- uses: tag_pairs
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour, videos FROM tag_pairs
),
nodes AS MATERIALIZED (
    SELECT tag, count(*) AS neighbours, sum(videos)::BIGINT AS strength, count(*) OVER () AS n FROM arcs GROUP BY tag
),
scores AS (
    SELECT 0 AS step, tag, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / n + 0.85 * sum(score * videos / strength)
    FROM scores
    JOIN nodes USING (tag)
    JOIN arcs USING (tag)
    WHERE step < 20
    GROUP BY step, neighbour, n
)
SELECT tag, neighbours, strength, score FROM scores JOIN nodes USING (tag) WHERE step = 20
