-- The fact with each row's tag set.
-- uses: curated_statistics
SELECT *, list_distinct([
           tag
           FOR tag IN [
               lower(regexp_replace(replace(piece, '"', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
               FOR piece IN string_split(coalesce(tags, ''), if(source = 'historical', '|', ','))
           ]
           IF tag NOT IN ('', '[none]')
       ]) AS tag_set
FROM curated_statistics
