WITH pending AS (
  SELECT c.* FROM configs c
  WHERE NOT EXISTS (SELECT 1 FROM file_logs l
                    WHERE l.status = 'L_SE' AND l.config_id IS NOT NULL AND l.config_id = c.config_id)
),
fails AS (
  SELECT config_id, time, file_path,
    count(*) OVER (PARTITION BY config_id) AS failures,
    row_number() OVER (PARTITION BY config_id ORDER BY time DESC, file_log_id DESC) AS rk
  FROM file_logs WHERE status = 'L_FE'
)
SELECT p.config_id, p.tble_staging, f.failures, f.time AS last_failure, f.file_path
FROM pending p JOIN fails f ON f.config_id = p.config_id AND f.rk = 1
