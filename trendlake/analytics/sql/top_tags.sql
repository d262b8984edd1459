-- uses: tagged_statistics
SELECT region, row_number() OVER (PARTITION BY region ORDER BY count(DISTINCT video_id) DESC, tag) AS tag_rank,
       tag, count(DISTINCT video_id) AS videos, count(*) AS video_days, sum(views)::BIGINT AS total_views
FROM (SELECT *, unnest(tag_set) AS tag FROM tagged_statistics)
GROUP BY region, tag
QUALIFY tag_rank <= 20
