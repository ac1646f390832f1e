-- Every catalog edit with the first reason to reject it, or null.
judged_edits AS (
    SELECT *, CASE
        WHEN sku IS NULL OR locale IS NULL THEN 'null_key'
        WHEN sku = '' THEN 'empty_partition_key'
        WHEN strlen(sku) > 65535 THEN 'key_too_long'
        WHEN list_count(tags) < len(tags)
          OR list_count(category_paths) < len(category_paths)
          OR list_count(flatten(category_paths)) < len(flatten(category_paths))
          OR list_count(map_values(attrs)) < cardinality(attrs) THEN 'null_element'
    END AS reason
    FROM item_catalog
)
