SELECT * FROM load_ledger
WHERE table_name = 'FACTTABLE'
  AND loaded_at > (SELECT max(loaded_at) FROM load_ledger) - INTERVAL 1 HOUR
  AND loaded_at <= (SELECT max(loaded_at) FROM load_ledger)
