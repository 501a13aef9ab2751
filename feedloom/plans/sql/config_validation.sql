WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY file_name) AS uses,
    property_id IN (SELECT property_id FROM process_properties) AS has_prop
  FROM configs
),
problems AS (
  SELECT config_id, 'no_file_name' AS problem FROM c WHERE file_name IS NULL OR trim(file_name) = ''
  UNION ALL SELECT config_id, 'no_location' FROM c WHERE save_location IS NULL OR trim(save_location) = ''
  UNION ALL SELECT config_id, 'shared_file_name' FROM c WHERE file_name IS NOT NULL AND uses > 1
  UNION ALL SELECT config_id, 'staging_mismatch' FROM c
    WHERE staging_table IS NULL OR staging_table <> coalesce(tble_staging, '')
  UNION ALL SELECT config_id, 'bad_ignore_rows' FROM c WHERE ignore_rows IS NULL OR ignore_rows < 0
  UNION ALL SELECT config_id, 'bad_delimiter' FROM c
    WHERE fields_terminated_by IS NULL OR length(fields_terminated_by) <> 1
  UNION ALL SELECT config_id, 'missing_property' FROM c WHERE property_id IS NULL OR NOT coalesce(has_prop, false)
  UNION ALL SELECT config_id, 'field_count' FROM c
    WHERE staging_fields IS NULL OR len(string_split(staging_fields, ',')) <> 21
)
SELECT config_id, problem FROM problems
