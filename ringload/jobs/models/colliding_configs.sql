WITH ${signed_runs}
SELECT description, signature, count(*) AS run_count, min(run_id) AS first_run_id,
       count(*) OVER (PARTITION BY signature) AS config_count
FROM signed_runs GROUP BY description, signature QUALIFY config_count > 1
