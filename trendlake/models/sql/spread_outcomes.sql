-- The videos and regions whose spread is predicted, with what then happened.
-- uses: video_lifecycle, chart_entries
SELECT video_id, region, first_day, debut <= first_day + 3 IS TRUE AS reached
FROM (SELECT *, unnest((SELECT list(DISTINCT region) FROM chart_entries)) AS region FROM video_lifecycle)
LEFT JOIN chart_entries USING (video_id, region)
WHERE debut IS DISTINCT FROM first_day
  AND first_day BETWEEN DATE '2024-01-29' AND (SELECT max(last_day) - 3 FROM video_lifecycle)
