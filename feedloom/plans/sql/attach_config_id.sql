WITH named AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM feed_files),
m AS (SELECT file_name, count(*) AS matches, min(config_id) AS cid FROM configs
      WHERE file_name IS NOT NULL GROUP BY file_name)
SELECT n.path AS file_path, n.file_name, coalesce(m.matches, 0) AS matches,
  CASE WHEN m.matches = 1 THEN m.cid END AS config_id
FROM named n LEFT JOIN m USING (file_name)
