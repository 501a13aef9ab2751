WITH firsts AS (
  SELECT config_id, min(time) AS first_success FROM file_logs
  WHERE status = 'L_SE' AND config_id IS NOT NULL GROUP BY config_id
),
c AS (
  SELECT config_id,
    CASE WHEN save_location IS NOT NULL AND file_name IS NOT NULL
         THEN regexp_replace(save_location, '/+$', '') || '/' || regexp_replace(file_name, '^/+', '') END AS file_path
  FROM configs
)
SELECT c.config_id, c.file_path, f.modified_at, s.first_success,
  (epoch_us(s.first_success) - epoch_us(f.modified_at)) / 3600000000.0 AS latency_hours
FROM c JOIN feed_files f ON f.path = c.file_path JOIN firsts s ON s.config_id = c.config_id
