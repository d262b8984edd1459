-- uses: parsed_rows
WITH delays AS (
    SELECT region, (min(epoch_us(loaded_at)) - epoch_us(ingested_at)) / 3.6e9 AS delay
    FROM parsed_rows
    WHERE source = 'api_v3' AND ingested_at IS NOT NULL
    GROUP BY region, _source_file, _ingestion_timestamp, ingested_at
)
SELECT region, count(*) AS files, count(*) FILTER (delay > 1) AS over_an_hour,
       count(*) FILTER (delay > 24) AS over_a_day, max(delay) AS max_hours,
       quantile_cont(delay, 0.5) AS median_hours, quantile_cont(delay, 0.99) AS p99_hours
FROM delays
GROUP BY region
