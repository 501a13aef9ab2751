SELECT l.file_log_id, l.config_id, l.status, l.file_path,
  CAST(trunc((epoch_us(l.end_time) - epoch_us(l.start_time)) / 1000000.0) AS BIGINT) AS process_duration,
  s.description, c.file_name, c.tble_staging
FROM file_logs l
LEFT JOIN status_lookup s ON s.status_code = l.status
LEFT JOIN configs c ON c.config_id = l.config_id
