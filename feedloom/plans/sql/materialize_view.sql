WITH pending AS (
  SELECT c.* FROM configs c
  WHERE NOT EXISTS (SELECT 1 FROM file_logs l
                    WHERE l.status = 'L_SE' AND l.config_id IS NOT NULL AND l.config_id = c.config_id)
)
SELECT config_id, file_name, tble_staging FROM pending
