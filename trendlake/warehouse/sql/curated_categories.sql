-- The dimension.
-- uses: instants
SELECT id, title AS category_name, region, _ingestion_timestamp, _source_file
FROM raw_reference_data
LEFT JOIN instants ON text = _ingestion_timestamp
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, region
    ORDER BY instant DESC NULLS LAST, _source_file DESC, title DESC NULLS LAST,
             _ingestion_timestamp DESC NULLS LAST
) = 1
