-- The fact with the name of each row's category.
-- uses: curated_statistics, curated_categories
SELECT f.*, coalesce(d.category_name, 'Unknown') AS category_name
FROM curated_statistics f
LEFT JOIN curated_categories d ON d.id = f.category_id AND d.region = f.region
