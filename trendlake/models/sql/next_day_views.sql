-- The rows whose views are forecast, with the views that they then had.
-- uses: curated_statistics
SELECT video_id, region, d.trending_date_parsed, d.views, n.views AS next_views
FROM curated_statistics d
JOIN curated_statistics n USING (video_id, region)
WHERE n.trending_date_parsed = d.trending_date_parsed + 1
  AND d.trending_date_parsed >= DATE '2024-01-29'
  AND least(d.views, n.views) > 0
