SELECT 'configs' AS table_name, 'config_id' AS column_name,
  CASE WHEN config_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS kind,
  CAST(config_id AS VARCHAR) AS value, count(*) AS rows
FROM configs GROUP BY config_id HAVING config_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'file_logs', 'file_log_id', CASE WHEN file_log_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END,
  CAST(file_log_id AS VARCHAR), count(*)
FROM file_logs GROUP BY file_log_id HAVING file_log_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'status_lookup', 'status_code', CASE WHEN status_code IS NULL THEN 'null_key' ELSE 'duplicate_key' END,
  status_code, count(*)
FROM status_lookup GROUP BY status_code HAVING status_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'process_properties', 'property_id',
  CASE WHEN property_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, CAST(property_id AS VARCHAR), count(*)
FROM process_properties GROUP BY property_id HAVING property_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'configs', 'property_id', 'orphan', CAST(property_id AS VARCHAR), count(*)
FROM configs WHERE property_id IS NOT NULL
  AND property_id NOT IN (SELECT property_id FROM process_properties WHERE property_id IS NOT NULL)
GROUP BY property_id
UNION ALL
SELECT 'file_logs', 'config_id', 'orphan', CAST(config_id AS VARCHAR), count(*)
FROM file_logs WHERE config_id IS NOT NULL
  AND config_id NOT IN (SELECT config_id FROM configs WHERE config_id IS NOT NULL)
GROUP BY config_id
UNION ALL
SELECT 'file_logs', 'status', 'orphan', status, count(*)
FROM file_logs WHERE status IS NOT NULL
  AND status NOT IN (SELECT status_code FROM status_lookup WHERE status_code IS NOT NULL)
GROUP BY status
