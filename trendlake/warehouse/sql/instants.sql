-- Every readable time text of the raw logs, with the UTC instant that it names.
WITH texts AS (
    SELECT unnest([_ingestion_timestamp, trending_date_raw, publish_time]) AS text FROM raw_statistics
    UNION
    SELECT _ingestion_timestamp FROM raw_reference_data
),
parts AS (
    SELECT text,
           try_cast(regexp_extract(text, '^.{19}(\.\d+)?') AS TIMESTAMP) AS wall_clock,
           coalesce(try_cast(regexp_extract(text, '([+-]\d\d):\d\d$', 1) AS INTEGER), 0) AS offset_hours,
           coalesce(try_cast(regexp_replace(text, '.*([+-])\d\d:(\d\d)$', '\1\2') AS INTEGER), 0) AS offset_minutes
    FROM texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
)
SELECT text, wall_clock - to_hours(offset_hours) - to_minutes(offset_minutes) AS instant
FROM parts
WHERE wall_clock IS NOT NULL
