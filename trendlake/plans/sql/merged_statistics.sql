-- The fact after three merges: a row is taken only if it is later than all that earlier merges saw.
-- uses: fact_candidates
WITH runs AS (
    SELECT *, (loaded_at >= TIMESTAMPTZ '2024-01-15 12:00:00+00')::INTEGER
                  + (loaded_at >= TIMESTAMPTZ '2024-01-29 12:00:00+00')::INTEGER AS run
    FROM fact_candidates
)
SELECT * EXCLUDE (ingested_at, loaded_at, precedence, run)
FROM runs r
WHERE ingested_at > coalesce((SELECT max(ingested_at) FROM runs WHERE run < r.run), TIMESTAMP '1970-01-01')
QUALIFY precedence = min(precedence) OVER (PARTITION BY video_id, region, trending_date_parsed)
