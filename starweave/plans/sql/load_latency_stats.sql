WITH f AS (SELECT file_path, min(arrived_at) AS first_seen FROM file_arrivals GROUP BY 1),
w AS (SELECT l.table_name, (epoch_us(l.loaded_at) - epoch_us(f.first_seen)) / 1e6 AS w FROM load_ledger l JOIN f USING (file_path))
SELECT table_name, count(*) AS loads, min(w) AS min_wait_s, avg(w) AS avg_wait_s, max(w) AS max_wait_s FROM w GROUP BY 1
