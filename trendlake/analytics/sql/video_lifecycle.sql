-- uses: video_profiles
SELECT video_id, p.title, p.channel_title, p.category_id,
       min(f.trending_date_parsed) AS first_day, max(f.trending_date_parsed) AS last_day,
       count(DISTINCT f.trending_date_parsed) AS days_trending, count(DISTINCT f.region) AS regions,
       first(f.region ORDER BY f.trending_date_parsed, f.region) AS first_region, max(f.views) AS peak_views,
       first(f.trending_date_parsed ORDER BY f.views DESC, f.trending_date_parsed) AS peak_day
FROM curated_statistics f
JOIN video_profiles p USING (video_id)
GROUP BY ALL
