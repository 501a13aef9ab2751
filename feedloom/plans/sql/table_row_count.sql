SELECT raw_table, count(*) AS rows, count(DISTINCT config_id) AS configs
FROM raw_phones GROUP BY raw_table
