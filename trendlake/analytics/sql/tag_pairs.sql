-- uses: profile_tags
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, a.tag_videos AS videos_a, b.tag_videos AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM profile_tags) / (videos_a * videos_b) AS lift
FROM profile_tags a
JOIN profile_tags b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY tag_a, tag_b, videos_a, videos_b
HAVING count(*) >= 3
