-- One row per video and tag of its profile.
-- uses: video_profiles
SELECT *, count(*) OVER (PARTITION BY tag) AS tag_videos
FROM (SELECT video_id, len(tag_set) AS video_tags, unnest(tag_set) AS tag FROM video_profiles)
