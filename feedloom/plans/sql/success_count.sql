SELECT file_path, count(*) FILTER (WHERE status = 'L_SE') AS successes, count(*) AS rows,
  count(*) FILTER (WHERE status = 'L_SE') = 0 AS needs_load
FROM file_logs GROUP BY file_path
