-- uses: curated_statistics
WITH ranked AS (
    SELECT region, trending_date_parsed,
           row_number() OVER (PARTITION BY region, trending_date_parsed ORDER BY views DESC, video_id) AS view_rank,
           video_id, title, views
    FROM curated_statistics
)
SELECT d.*, p.view_rank AS previous_rank, p.view_rank - d.view_rank AS rank_change,
       d.views - p.views AS views_gained
FROM ranked d
LEFT JOIN ranked p
    ON p.video_id = d.video_id AND p.region = d.region AND p.trending_date_parsed = d.trending_date_parsed - 1
WHERE d.view_rank <= 10
