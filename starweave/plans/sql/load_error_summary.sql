SELECT table_name, status, first_error, count(*) AS loads, count(DISTINCT file_path) AS files,
       sum(rows_parsed) AS rows_parsed, sum(rows_loaded) AS rows_loaded, max(loaded_at) AS last_failure
FROM load_ledger WHERE status <> 'LOADED' GROUP BY ALL
