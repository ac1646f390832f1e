WITH ${signed_runs}
SELECT signature, description, count(*) AS run_count, count(*) FILTER (run_state = 'SUCCESS') AS success_count,
       first(run_id ORDER BY started_at DESC NULLS LAST, run_id DESC) FILTER (run_state = 'SUCCESS') AS latest_run_id
FROM signed_runs GROUP BY signature, description
