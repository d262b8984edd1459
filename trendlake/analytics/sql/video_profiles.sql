-- Each video's fact row of the latest day, then the first region.
-- uses: tagged_statistics
SELECT *
FROM tagged_statistics
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date_parsed DESC, region) = 1
