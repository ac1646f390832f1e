WITH ${signed_runs}
SELECT description, signature, count(*) AS run_count, min(run_id) AS first_run_id,
       bool_or(run_state = 'SUCCESS') AS trained
FROM signed_runs GROUP BY description, signature
