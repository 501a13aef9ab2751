WITH last AS (
  SELECT config_id, count,
    row_number() OVER (PARTITION BY config_id ORDER BY time DESC, file_log_id DESC) AS rk
  FROM file_logs WHERE status = 'L_SE' AND config_id IS NOT NULL
),
loaded AS (SELECT config_id, count(*) AS n FROM raw_phones WHERE config_id IS NOT NULL GROUP BY config_id)
SELECT l.config_id, l.count AS logged_count, coalesce(d.n, 0) AS loaded_rows,
  coalesce(d.n, 0) - l.count AS difference, coalesce(d.n, 0) - l.count = 0 AS matches
FROM last l LEFT JOIN loaded d USING (config_id) WHERE l.rk = 1
