-- uses: curated_statistics
SELECT video_id, region, trending_date_parsed, column_name, observed, if(observed < low, 'below', 'above') AS side
FROM curated_statistics,
     LATERAL (
         VALUES ('views', views::DOUBLE, 0, 50000000000), ('likes', likes, 0, NULL), ('dislikes', dislikes, 0, NULL),
                ('comment_count', comment_count, 0, NULL), ('like_ratio', like_ratio, NULL, 1)
     ) AS bounds (column_name, observed, low, high)
WHERE observed < low OR observed > high
