WITH l AS (SELECT * FROM file_logs WHERE config_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY time DESC, file_log_id DESC) AS rk,
             count(*) OVER (PARTITION BY config_id) AS n,
             bool_or(coalesce(status = 'L_SE', false)) OVER (PARTITION BY config_id) AS ever
           FROM l)
SELECT config_id, status AS last_status, time AS last_time, file_log_id AS last_log_id, n AS rows,
  ever AS ever_loaded
FROM ranked WHERE rk = 1
