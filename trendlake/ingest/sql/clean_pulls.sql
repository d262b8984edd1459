-- Both kinds of pull, with clean regions and the number of their items.
SELECT dataset, pull_id, make_timestamp(epoch_us(run_ts)) AS run_ts, error, item_count,
       lower(regexp_replace(region_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS region
FROM (
    SELECT 'statistics' AS dataset, * EXCLUDE (response), coalesce(len(response.items), 0) AS item_count
    FROM trending_pulls
    UNION ALL
    SELECT 'categories', * EXCLUDE (response), coalesce(len(response.items), 0)
    FROM category_pulls
)
