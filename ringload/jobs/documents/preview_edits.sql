WITH spelled AS (
    SELECT edit_id, sku, title, pack,
           list_transform([tags] || coalesce(category_paths, []), lambda texts:
               '[ ' || coalesce(list_aggregate(
                   list_transform(texts, lambda text: coalesce(to_json(text)::VARCHAR, 'null')), 'string_agg', ', ')
                   || ' ', if(texts IS NULL, NULL, '')) || ']') AS lists,
           category_paths IS NULL AS no_paths
    FROM item_catalog
)
SELECT DISTINCT edit_id, concat_ws(chr(10),
    '{',
    '  "sku" : ' || coalesce(to_json(sku)::VARCHAR, 'null') || ',',
    '  "title" : ' || coalesce(to_json(title)::VARCHAR, 'null') || ',',
    '  "tags" : ' || coalesce(lists[1], 'null') || ',',
    '  "category_paths" : ' || if(no_paths, 'null', '[ ' || coalesce(list_aggregate(
        list_transform(lists[2:], lambda path: coalesce(path, 'null')), 'string_agg', ', ') || ' ', '') || ']') || ',',
    '  "pack" : ' || if(pack IS NULL, 'null', concat_ws(chr(10),
        '{',
        '    "width_mm" : ' || coalesce(pack.width_mm::VARCHAR, 'null') || ',',
        '    "grams" : ' || coalesce(pack.grams::VARCHAR, 'null') || ',',
        '    "wrap" : ' || coalesce(to_json(pack.wrap)::VARCHAR, 'null'),
        '  }')),
    '}') AS doc
FROM spelled
