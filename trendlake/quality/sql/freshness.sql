-- uses: parsed_rows
SELECT *, (epoch_us(TIMESTAMP '2024-02-12') - epoch_us(latest_ingestion)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT region, max(ingested_at) AS latest_ingestion FROM parsed_rows GROUP BY region
    UNION ALL
    SELECT 'ALL', max(ingested_at) FROM parsed_rows
)
