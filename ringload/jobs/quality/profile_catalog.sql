WITH nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM item_catalog) ON COLUMNS(*) INTO NAME column_name VALUE null_rows),
sizes AS (
    SELECT unnest([
        {name: 'sku', bytes: max(strlen(sku))}, {name: 'locale', bytes: max(strlen(locale))},
        {name: 'title', bytes: max(strlen(title))}, {name: 'thumb', bytes: max(octet_length(thumb))}], recursive := true)
    FROM item_catalog
),
collections AS (
    SELECT unnest([
        {name: 'tags', elements: max(len(tags)), holes: count(*) FILTER (list_count(tags) < len(tags))},
        {name: 'category_paths', elements: max(len(category_paths)),
         holes: count(*) FILTER (list_count(category_paths) < len(category_paths)
                                 OR list_count(flatten(category_paths)) < len(flatten(category_paths)))},
        {name: 'attrs', elements: max(cardinality(attrs))::BIGINT,
         holes: count(*) FILTER (list_count(map_values(attrs)) < cardinality(attrs))}], recursive := true)
    FROM item_catalog
),
places AS (SELECT column_name, row_number() OVER ()::INT AS ordinal FROM (DESCRIBE item_catalog))
SELECT column_name, ordinal, null_rows, holes AS inner_null_rows, bytes AS max_bytes, elements AS max_elements
FROM places JOIN nulls USING (column_name)
LEFT JOIN sizes ON sizes.name = column_name LEFT JOIN collections ON collections.name = column_name
