-- The channel mart beside its views and ranks before the last day's loads.
-- uses: channel_analytics
WITH earlier_fact AS (
    SELECT *
    FROM valid_rows
    WHERE loaded_at < TIMESTAMPTZ '2024-02-11 00:00:00+00'
    QUALIFY precedence = min(precedence) OVER (PARTITION BY video_id, region, trending_date_parsed)
),
earlier_mart AS (
    SELECT channel_title, region, sum(views)::BIGINT AS previous_views,
           row_number() OVER (PARTITION BY region ORDER BY sum(views) DESC, channel_title) AS previous_rank
    FROM earlier_fact
    WHERE channel_title IS NOT NULL
    GROUP BY channel_title, region
)
SELECT * FROM channel_analytics LEFT JOIN earlier_mart USING (channel_title, region)
