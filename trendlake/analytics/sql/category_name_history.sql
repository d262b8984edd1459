-- uses: instants
WITH seen AS (
    SELECT id, region, instant, first(title ORDER BY _source_file DESC, title DESC NULLS LAST) AS title
    FROM raw_reference_data
    JOIN instants ON text = _ingestion_timestamp
    WHERE id IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM seen QUALIFY [title] IS DISTINCT FROM lag([title]) OVER (PARTITION BY id, region ORDER BY instant)
)
SELECT id, region, row_number() OVER history AS version_no, title AS category_name, instant AS valid_from,
       lead(instant) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id, region ORDER BY instant)
