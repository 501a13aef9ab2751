WITH last AS (SELECT file_path, max(time) AS last_success FROM file_logs
              WHERE status = 'L_SE' GROUP BY file_path)
SELECT f.path AS file_path, l.last_success, f.modified_at
FROM feed_files f JOIN last l ON l.file_path = f.path
WHERE f.modified_at > l.last_success
