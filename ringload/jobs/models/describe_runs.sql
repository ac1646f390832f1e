WITH ${signed_runs}
SELECT run_id, description FROM signed_runs
