-- uses: curated_statistics
WITH centred AS (
    SELECT video_id, region, trending_date_parsed, category_id, engagement_rate,
           median(engagement_rate) OVER (PARTITION BY region, category_id) AS median_rate
    FROM curated_statistics
    WHERE views > 0 AND category_id IS NOT NULL
)
SELECT *, (engagement_rate - median_rate)
              / nullif(median(abs(engagement_rate - median_rate)) OVER (PARTITION BY region, category_id), 0) AS score
FROM centred
QUALIFY score > 10
