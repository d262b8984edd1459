-- uses: valid_rows
WITH loaded AS (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM valid_rows),
marks AS (
    SELECT load_day,
           (SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01') FROM loaded WHERE load_day < d.load_day) AS mark
    FROM (SELECT DISTINCT load_day FROM loaded) d
),
classified AS (
    SELECT load_day, mark, (video_id, region, trending_date_parsed) AS fact_key, ingested_at > mark AS accepted,
           min(load_day) FILTER (ingested_at > mark) OVER (PARTITION BY video_id, region, trending_date_parsed)
               AS inserted_on
    FROM loaded
    JOIN marks USING (load_day)
),
runs AS (
    SELECT load_day, mark, count(*) AS valid_rows, count(*) FILTER (NOT accepted) AS late_rows,
           count(DISTINCT fact_key) FILTER (accepted AND load_day = inserted_on) AS inserted,
           count(DISTINCT fact_key) FILTER (accepted AND load_day > inserted_on) AS updated
    FROM classified
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (ORDER BY load_day))::BIGINT AS table_rows FROM runs
