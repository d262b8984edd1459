WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(loaded_at))) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM raw_statistics
)
SELECT window_start, count(*) AS row_count, (row_count - count(title)) * 100 / row_count AS null_title_pct,
       (row_count - count(channel_title)) * 100 / row_count AS null_channel_pct,
       count(*) FILTER (views NOT BETWEEN 0 AND 50000000000) AS views_out_of_range,
       row_count >= 10 AND null_title_pct <= 5 AND null_channel_pct <= 5 AND views_out_of_range = 0 AS passed
FROM windowed
GROUP BY window_start
