SELECT DISTINCT edit_id, tags, category_paths, pack IS NOT NULL AS has_pack,
       pack.width_mm AS width_mm, pack.grams AS grams, pack.wrap AS wrap
FROM item_catalog
