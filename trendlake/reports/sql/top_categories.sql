-- uses: category_analytics
SELECT category_name, region, total_views, view_share_pct
FROM category_analytics
ORDER BY total_views DESC, region, trending_date_parsed, category_id
LIMIT 20
