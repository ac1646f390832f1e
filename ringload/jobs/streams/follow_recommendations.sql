WITH ${latest_recs}
SELECT * REPLACE (scored_at - to_microseconds((epoch_us(scored_at) % 1000 + 1000) % 1000) AS scored_at) FROM latest_recs
