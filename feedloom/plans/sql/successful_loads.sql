SELECT file_log_id, config_id, file_path, time, count FROM file_logs
WHERE status = 'L_SE' AND file_path IN (SELECT path FROM feed_files)
