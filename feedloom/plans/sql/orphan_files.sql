SELECT path AS file_path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
  CAST(octet_length(content) AS BIGINT) AS size_bytes, modified_at
FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM configs c WHERE c.file_name = regexp_extract(f.path, '([^/]*)$', 1))
