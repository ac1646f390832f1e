WITH ${judged_edits},
titles AS (
    SELECT sku, locale, title FROM judged_edits WHERE reason IS NULL OR reason = 'null_element'
    QUALIFY row_number() OVER (PARTITION BY sku, locale ORDER BY updated_at DESC NULLS LAST, edit_id DESC NULLS LAST) = 1
)
SELECT sku,
       '{' || string_agg(to_json(locale)::VARCHAR || ':' || coalesce(to_json(title)::VARCHAR, 'null'), ',' ORDER BY locale)
       || '}' AS doc,
       count(*)::INT AS locale_count
FROM titles GROUP BY sku
