WITH flags AS (
    SELECT source, COLUMNS(* EXCLUDE (region, source, _ingestion_timestamp, _source_file, loaded_at)) IS NULL
    FROM raw_statistics
)
SELECT source, column_name, count(*) AS total_rows, count(*) FILTER (missing) AS null_rows,
       null_rows * 100 / total_rows AS null_percentage, null_rows = 0 AS not_null_passed,
       null_rows * 20 <= total_rows AS threshold_passed
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE missing)
GROUP BY source, column_name
