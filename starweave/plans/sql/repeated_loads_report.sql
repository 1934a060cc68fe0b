SELECT table_name, file_path, count(*) AS loads,
       sum(rows_loaded) - arg_min_null(rows_loaded, (loaded_at, load_id)) AS extra_rows
FROM load_ledger WHERE status IN ('LOADED', 'PARTIALLY_LOADED') GROUP BY ALL HAVING count(*) > 1
