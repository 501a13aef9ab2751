WITH e AS (SELECT DISTINCT config_id, save_location, tble_warehouse, tble_staging, url, file_name, schedule, staging_fields, dw_fields, fields_terminated_by, optionally_enclosed_by, lines_terminated_by, ignore_rows, staging_table, property_id, edited_at FROM config_edits),
latest AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY config_id ORDER BY edited_at DESC NULLS LAST, CAST(config_id AS VARCHAR) DESC NULLS LAST, CAST(save_location AS VARCHAR) DESC NULLS LAST, CAST(tble_warehouse AS VARCHAR) DESC NULLS LAST, CAST(tble_staging AS VARCHAR) DESC NULLS LAST, CAST(url AS VARCHAR) DESC NULLS LAST, CAST(file_name AS VARCHAR) DESC NULLS LAST, CAST(schedule AS VARCHAR) DESC NULLS LAST, CAST(staging_fields AS VARCHAR) DESC NULLS LAST, CAST(dw_fields AS VARCHAR) DESC NULLS LAST, CAST(fields_terminated_by AS VARCHAR) DESC NULLS LAST, CAST(optionally_enclosed_by AS VARCHAR) DESC NULLS LAST, CAST(lines_terminated_by AS VARCHAR) DESC NULLS LAST, CAST(ignore_rows AS VARCHAR) DESC NULLS LAST, CAST(staging_table AS VARCHAR) DESC NULLS LAST, CAST(property_id AS VARCHAR) DESC NULLS LAST) AS rk
    FROM e WHERE config_id IN (SELECT config_id FROM configs WHERE config_id IS NOT NULL)
  ) WHERE rk = 1
),
updated AS (
  SELECT o.config_id,
  CASE WHEN n.config_id IS NOT NULL THEN n.save_location ELSE o.save_location END AS save_location,
  CASE WHEN n.config_id IS NOT NULL THEN n.tble_warehouse ELSE o.tble_warehouse END AS tble_warehouse,
  CASE WHEN n.config_id IS NOT NULL THEN n.tble_staging ELSE o.tble_staging END AS tble_staging,
  CASE WHEN n.config_id IS NOT NULL THEN n.url ELSE o.url END AS url,
  CASE WHEN n.config_id IS NOT NULL THEN n.file_name ELSE o.file_name END AS file_name,
  CASE WHEN n.config_id IS NOT NULL THEN n.schedule ELSE o.schedule END AS schedule,
  CASE WHEN n.config_id IS NOT NULL THEN n.staging_fields ELSE o.staging_fields END AS staging_fields,
  CASE WHEN n.config_id IS NOT NULL THEN n.dw_fields ELSE o.dw_fields END AS dw_fields,
  CASE WHEN n.config_id IS NOT NULL THEN n.fields_terminated_by ELSE o.fields_terminated_by END AS fields_terminated_by,
  CASE WHEN n.config_id IS NOT NULL THEN n.optionally_enclosed_by ELSE o.optionally_enclosed_by END AS optionally_enclosed_by,
  CASE WHEN n.config_id IS NOT NULL THEN n.lines_terminated_by ELSE o.lines_terminated_by END AS lines_terminated_by,
  CASE WHEN n.config_id IS NOT NULL THEN n.ignore_rows ELSE o.ignore_rows END AS ignore_rows,
  CASE WHEN n.config_id IS NOT NULL THEN n.staging_table ELSE o.staging_table END AS staging_table,
  CASE WHEN n.config_id IS NOT NULL THEN n.property_id ELSE o.property_id END AS property_id,
  CASE WHEN n.config_id IS NOT NULL AND NOT (o.save_location IS NOT DISTINCT FROM n.save_location AND o.tble_warehouse IS NOT DISTINCT FROM n.tble_warehouse AND o.tble_staging IS NOT DISTINCT FROM n.tble_staging AND o.url IS NOT DISTINCT FROM n.url AND o.file_name IS NOT DISTINCT FROM n.file_name AND o.schedule IS NOT DISTINCT FROM n.schedule AND o.staging_fields IS NOT DISTINCT FROM n.staging_fields AND o.dw_fields IS NOT DISTINCT FROM n.dw_fields AND o.fields_terminated_by IS NOT DISTINCT FROM n.fields_terminated_by AND o.optionally_enclosed_by IS NOT DISTINCT FROM n.optionally_enclosed_by AND o.lines_terminated_by IS NOT DISTINCT FROM n.lines_terminated_by AND o.ignore_rows IS NOT DISTINCT FROM n.ignore_rows AND o.staging_table IS NOT DISTINCT FROM n.staging_table AND o.property_id IS NOT DISTINCT FROM n.property_id) THEN n.edited_at END AS last_modified,
  CASE WHEN n.config_id IS NOT NULL AND NOT (o.save_location IS NOT DISTINCT FROM n.save_location AND o.tble_warehouse IS NOT DISTINCT FROM n.tble_warehouse AND o.tble_staging IS NOT DISTINCT FROM n.tble_staging AND o.url IS NOT DISTINCT FROM n.url AND o.file_name IS NOT DISTINCT FROM n.file_name AND o.schedule IS NOT DISTINCT FROM n.schedule AND o.staging_fields IS NOT DISTINCT FROM n.staging_fields AND o.dw_fields IS NOT DISTINCT FROM n.dw_fields AND o.fields_terminated_by IS NOT DISTINCT FROM n.fields_terminated_by AND o.optionally_enclosed_by IS NOT DISTINCT FROM n.optionally_enclosed_by AND o.lines_terminated_by IS NOT DISTINCT FROM n.lines_terminated_by AND o.ignore_rows IS NOT DISTINCT FROM n.ignore_rows AND o.staging_table IS NOT DISTINCT FROM n.staging_table AND o.property_id IS NOT DISTINCT FROM n.property_id) THEN 'changed' ELSE 'unchanged' END AS change
  FROM configs o LEFT JOIN latest n ON n.config_id = o.config_id
),
fresh AS (
  SELECT (SELECT coalesce(max(config_id), 0) FROM configs)
         + row_number() OVER (ORDER BY edited_at NULLS FIRST, file_name NULLS FIRST, CAST(save_location AS VARCHAR) NULLS FIRST, CAST(tble_warehouse AS VARCHAR) NULLS FIRST, CAST(tble_staging AS VARCHAR) NULLS FIRST, CAST(url AS VARCHAR) NULLS FIRST, CAST(schedule AS VARCHAR) NULLS FIRST, CAST(staging_fields AS VARCHAR) NULLS FIRST, CAST(dw_fields AS VARCHAR) NULLS FIRST, CAST(fields_terminated_by AS VARCHAR) NULLS FIRST, CAST(optionally_enclosed_by AS VARCHAR) NULLS FIRST, CAST(lines_terminated_by AS VARCHAR) NULLS FIRST, CAST(ignore_rows AS VARCHAR) NULLS FIRST, CAST(staging_table AS VARCHAR) NULLS FIRST, CAST(property_id AS VARCHAR) NULLS FIRST) AS config_id,
    save_location, tble_warehouse, tble_staging, url, file_name, schedule, staging_fields, dw_fields, fields_terminated_by, optionally_enclosed_by, lines_terminated_by, ignore_rows, staging_table, property_id, edited_at AS last_modified, 'new' AS change
  FROM e WHERE config_id IS NULL
)
SELECT * FROM updated
UNION ALL
SELECT * FROM fresh
