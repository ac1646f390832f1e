WITH datasets AS (
    SELECT object_path AS dataset_path FROM storage_listing
    WHERE is_folder AND regexp_full_match(object_path, '/results/[^/]+') AND NOT suffix(object_path, '_exported_to_cass')
),
files AS (
    SELECT regexp_extract(object_path, '^(/results/[^/]+)/', 1) AS dataset_path, count(*) AS files,
           sum(size_bytes) AS bytes, max(modified_at) AS newest
    FROM storage_listing WHERE NOT is_folder GROUP BY ALL
)
SELECT dataset_path, coalesce(files, 0) AS file_count, coalesce(bytes, 0)::BIGINT AS size_bytes,
       greatest(1, coalesce(bytes, 0) // 1048576)::BIGINT AS size_mib, greatest(1, size_mib // 256) AS write_partitions,
       marker.object_path IS NOT NULL AS exported, coalesce(newest > marker.modified_at, false) AS changed_since
FROM datasets LEFT JOIN files USING (dataset_path)
LEFT JOIN storage_listing marker ON marker.object_path = dataset_path || '_exported_to_cass'
