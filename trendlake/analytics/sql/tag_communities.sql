-- uses: tag_pairs
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour, videos
    FROM tag_pairs
    WHERE lift >= 3
),
arcs AS MATERIALIZED (FROM links UNION ALL SELECT tag, tag, max(videos) FROM links GROUP BY tag),
votes AS (
    SELECT DISTINCT 0 AS step, tag, tag AS community FROM arcs
    UNION ALL
    SELECT step + 1, neighbour, community
    FROM votes
    JOIN arcs USING (tag)
    WHERE step < 10
    GROUP BY step, neighbour, community
    QUALIFY row_number() OVER (PARTITION BY neighbour ORDER BY sum(videos) DESC, community) = 1
)
SELECT tag, community, count(*) OVER (PARTITION BY community) AS community_size FROM votes WHERE step = 10
