WITH pending AS (
  SELECT c.* FROM configs c
  WHERE NOT EXISTS (SELECT 1 FROM file_logs l
                    WHERE l.status = 'L_SE' AND l.config_id IS NOT NULL AND l.config_id = c.config_id)
)
SELECT p.config_id, p.file_name, p.tble_staging,
  (SELECT count(*) FROM file_logs l WHERE l.config_id = p.config_id AND l.status = 'L_FE') AS failures
FROM pending p
