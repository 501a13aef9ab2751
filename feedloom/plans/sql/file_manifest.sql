WITH c AS (SELECT config_id, CASE WHEN save_location IS NOT NULL AND file_name IS NOT NULL THEN regexp_replace(save_location, '/+$', '') || '/' || regexp_replace(file_name, '^/+', '') END AS file_path FROM configs)
SELECT c.config_id, c.file_path, f.path IS NOT NULL AS present,
  CAST(octet_length(f.content) AS BIGINT) AS size_bytes, f.modified_at
FROM c LEFT JOIN feed_files f ON f.path = c.file_path
