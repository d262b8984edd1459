-- The videos whose category is predicted.
-- uses: video_lifecycle
SELECT video_id, category_id FROM video_lifecycle WHERE first_day >= DATE '2024-01-29'
