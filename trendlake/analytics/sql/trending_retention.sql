-- uses: chart_entries
WITH cohorts AS (
    SELECT *, date_trunc('week', debut)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY region, cohort_week) AS cohort_size
    FROM chart_entries
)
SELECT region, cohort_week, trending_date_parsed - debut AS day_offset, cohort_size, count(*) AS retained,
       count(*) / cohort_size AS retention
FROM curated_statistics
JOIN cohorts USING (video_id, region)
GROUP BY region, cohort_week, day_offset, cohort_size
