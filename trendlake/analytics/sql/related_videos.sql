-- uses: profile_tags
SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS shared_tags,
       count(*) / (max(a.video_tags + b.video_tags) - count(*)) AS jaccard
FROM profile_tags a
JOIN profile_tags b ON a.tag = b.tag AND a.video_id < b.video_id
WHERE a.video_tags >= 5 AND b.video_tags >= 5
GROUP BY ALL
HAVING jaccard >= 0.5
