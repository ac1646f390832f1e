SELECT blob_id, session_key, saved_at - to_microseconds((epoch_us(saved_at) % 1000 + 1000) % 1000) AS saved_at, doc_bytes
FROM session_blobs
