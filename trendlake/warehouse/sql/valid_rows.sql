-- The raw rows that can enter the fact. Of two rows, the one with the smaller precedence wins.
-- uses: parsed_rows
SELECT *,
       row_number() OVER (
           ORDER BY ingested_at DESC, _source_file DESC, views DESC, title DESC NULLS LAST,
                    channel_title DESC NULLS LAST, category_id DESC NULLS LAST, publish_time DESC NULLS LAST,
                    source DESC, tags DESC NULLS LAST, likes DESC, dislikes DESC NULLS LAST,
                    comment_count DESC, description DESC NULLS LAST, _ingestion_timestamp DESC
       ) AS precedence
FROM (
    SELECT * REPLACE (
        coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(comment_count, 0) AS comment_count
    )
    FROM parsed_rows
    WHERE video_id <> '' AND ingested_at > TIMESTAMP '1970-01-01' AND trending_date_parsed IS NOT NULL
)
