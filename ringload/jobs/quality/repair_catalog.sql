WITH ${judged_edits}
SELECT sku, locale, edit_id, list_filter(tags, lambda tag: tag IS NOT NULL) AS tags,
       list_transform(list_filter(category_paths, lambda path: path IS NOT NULL),
                      lambda path: list_filter(path, lambda step: step IS NOT NULL)) AS category_paths,
       reason IS NOT NULL AS repaired
FROM judged_edits WHERE reason IS NULL OR reason = 'null_element'
QUALIFY row_number() OVER (PARTITION BY sku, locale ORDER BY updated_at DESC NULLS LAST, edit_id DESC NULLS LAST) = 1
