-- uses: parsed_rows
WITH covered AS (
    SELECT DISTINCT region, date_trunc('hour', ingested_at) AS hour_start
    FROM parsed_rows
    WHERE source = 'api_v3' AND ingested_at IS NOT NULL
),
period AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start,
           list(DISTINCT region) AS regions
    FROM covered
),
missing AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY region ORDER BY hour_start)) AS stretch
    FROM (SELECT unnest(regions) AS region, hour_start FROM period EXCEPT SELECT * FROM covered)
)
SELECT region, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours
FROM missing
GROUP BY region, stretch
