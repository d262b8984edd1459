-- uses: curated_statistics, category_name_history
SELECT f.region, category_id, coalesce(h.category_name, 'Unknown') AS category_name, count(*) AS fact_rows,
       sum(views)::BIGINT AS total_views, min(trending_date_parsed) AS first_day,
       max(trending_date_parsed) AS last_day
FROM curated_statistics f
JOIN instants ON text = _ingestion_timestamp
LEFT JOIN category_name_history h
    ON h.id = category_id AND h.region = f.region
    AND instant >= valid_from AND instant < coalesce(valid_to, TIMESTAMP 'infinity')
WHERE category_id IS NOT NULL
GROUP BY ALL
