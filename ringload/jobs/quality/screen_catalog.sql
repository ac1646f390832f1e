WITH ${judged_edits}
SELECT edit_id, strlen(sku)::INT AS sku_bytes, reason FROM judged_edits WHERE reason IS NOT NULL
