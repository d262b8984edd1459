WITH compacted AS (
    SELECT _source_file, count(*) AS rows_after
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_statistics)
    GROUP BY ALL
)
SELECT _source_file, count(*) AS rows_before, rows_after, count(DISTINCT loaded_at) AS loads,
       make_timestamp(epoch_us(min(loaded_at))) AS first_loaded_at
FROM raw_statistics
JOIN compacted USING (_source_file)
GROUP BY ALL
