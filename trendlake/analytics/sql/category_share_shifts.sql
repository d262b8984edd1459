-- uses: category_analytics
WITH weekly AS (
    SELECT region, date_trunc('week', trending_date_parsed)::DATE AS week_start, category_name,
           sum(total_views) AS views
    FROM category_analytics
    GROUP BY ALL
),
totals AS (SELECT region, week_start, sum(views) AS views FROM weekly GROUP BY ALL)
SELECT region, week_start, category_name, coalesce(n.views, 0)::BIGINT AS total_views,
       coalesce(n.views, 0) * 100 / nullif(t.views, 0) AS share_pct,
       coalesce(p.views, 0) * 100 / nullif(pt.views, 0) AS previous_share_pct,
       share_pct - previous_share_pct AS shift_points
FROM weekly n
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) p USING (region, week_start, category_name)
JOIN totals t USING (region, week_start)
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM totals) pt USING (region, week_start)
