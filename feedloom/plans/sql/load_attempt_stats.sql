WITH l AS (SELECT * FROM file_logs WHERE config_id IS NOT NULL),
per AS (
  SELECT config_id, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'L_FE') AS failures,
    count(*) FILTER (WHERE status = 'L_SE') AS successes,
    min(time) AS first_time,
    min(time) FILTER (WHERE status = 'L_SE') AS first_success
  FROM l GROUP BY config_id
)
SELECT p.config_id, p.attempts, p.failures, p.successes,
  p.attempts - p.failures - p.successes AS other_status, p.first_time, p.first_success,
  CASE WHEN p.first_success IS NOT NULL THEN
    (SELECT count(*) FROM l WHERE l.config_id = p.config_id AND l.status = 'L_FE'
       AND l.time < p.first_success) END AS failures_before_success,
  (epoch_us(p.first_success) - epoch_us(p.first_time)) / 3600000000.0 AS hours_to_success
FROM per p
