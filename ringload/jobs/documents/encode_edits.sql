SELECT DISTINCT edit_id,
       rtrim(to_json({sku: sku, locale: locale, item_id: item_id, title: title, tags: tags,
                      category_paths: category_paths})::VARCHAR, '}')
       || ',"price":' || coalesce(price::VARCHAR, 'null') || ','
       || substr(to_json({listed: listed, attrs: attrs, pack: pack})::VARCHAR, 2) AS doc
FROM item_catalog
