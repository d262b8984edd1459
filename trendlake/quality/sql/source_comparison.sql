-- uses: valid_rows
WITH latest AS (
    SELECT *
    FROM valid_rows
    QUALIFY precedence = min(precedence) OVER (PARTITION BY source, video_id, region, trending_date_parsed)
)
SELECT region, trending_date_parsed, count(a.views + h.views) AS in_both,
       count(*) - count(h.views) AS api_only, count(*) - count(a.views) AS history_only,
       sum(if(a.views + h.views IS NULL, 0, a.views))::BIGINT AS api_views,
       sum(if(a.views + h.views IS NULL, 0, h.views))::BIGINT AS history_views,
       count(a.views + h.views) FILTER (a.category_id IS DISTINCT FROM h.category_id) AS category_conflicts
FROM (FROM latest WHERE source = 'api_v3') a
FULL JOIN (FROM latest WHERE source = 'historical') h USING (video_id, region, trending_date_parsed)
GROUP BY region, trending_date_parsed
HAVING count(a.views) > 0 AND count(h.views) > 0
