WITH ${signed_runs}
SELECT run_id, signature FROM signed_runs
