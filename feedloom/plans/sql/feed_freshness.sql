WITH c AS (
  SELECT config_id,
    CASE WHEN regexp_full_match(tble_staging, 'staging_phone_(.*)_temp')
         THEN regexp_extract(tble_staging, '^staging_phone_(.*)_temp$', 1) END AS retailer
  FROM configs
),
per AS (
  SELECT config_id, max(time) FILTER (WHERE status = 'L_SE') AS last_success,
    count(*) FILTER (WHERE status = 'L_SE') AS ok, count(*) FILTER (WHERE status = 'L_FE') AS bad
  FROM file_logs WHERE config_id IS NOT NULL GROUP BY config_id
)
SELECT c.retailer, count(*) AS configs,
  count(*) FILTER (WHERE coalesce(p.ok, 0) > 0) AS loaded,
  count(*) FILTER (WHERE coalesce(p.ok, 0) = 0) AS pending,
  count(*) FILTER (WHERE coalesce(p.ok, 0) = 0 AND coalesce(p.bad, 0) > 0) AS failing,
  max(p.last_success) AS last_success
FROM c LEFT JOIN per p USING (config_id) GROUP BY c.retailer
