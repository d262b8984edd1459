-- uses: clean_pulls
SELECT if(
           dataset = 'statistics',
           'raw_statistics/region=' || region || strftime(run_ts, '/date=%Y-%m-%d/hour=%H/%Y%m%d_%H%M%S.json'),
           'raw_statistics_reference_data/region=' || region || strftime(run_ts, '/date=%Y-%m-%d/')
               || region || '_category_id.json'
       ) AS path,
       dataset, region, strftime(run_ts, '%Y%m%d_%H%M%S') AS ingestion_id, run_ts AS ingestion_ts, item_count
FROM clean_pulls
WHERE error IS NULL AND pull_id IN (SELECT pull_id FROM trending_pulls WHERE error IS NULL)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY run_ts DESC, pull_id DESC) = 1
