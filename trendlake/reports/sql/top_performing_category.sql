-- uses: category_share_report
SELECT region, category_name, total_views
FROM category_share_report
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_views DESC, category_name) = 1
