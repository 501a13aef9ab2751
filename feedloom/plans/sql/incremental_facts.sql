-- Facts numbered in two runs: rows crawled in 2024 first, then all others after them.
WITH r AS (
  SELECT *, CASE WHEN starts_with(raw_table, 'raw_phone_') THEN substr(raw_table, 11) ELSE raw_table END AS retailer,
    CASE WHEN starts_with(field_20, '2024-') THEN 1 ELSE 2 END AS run
  FROM raw_phones
)
SELECT retailer,
  row_number() OVER (PARTITION BY retailer ORDER BY run, field_1 NULLS FIRST, field_2 NULLS FIRST, field_3 NULLS FIRST, field_4 NULLS FIRST, field_5 NULLS FIRST, field_6 NULLS FIRST, field_7 NULLS FIRST, field_8 NULLS FIRST, field_9 NULLS FIRST, field_10 NULLS FIRST, field_11 NULLS FIRST, field_12 NULLS FIRST, field_13 NULLS FIRST, field_14 NULLS FIRST, field_15 NULLS FIRST, field_16 NULLS FIRST, field_17 NULLS FIRST, field_18 NULLS FIRST, field_19 NULLS FIRST, field_20 NULLS FIRST, field_21 NULLS FIRST) AS id,
  run,
  field_1 AS name,
  CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price,
  CASE WHEN regexp_full_match(trim(field_3), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( .*)?') THEN TRY_CAST(regexp_extract(trim(field_3), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END AS release_date,
  CASE WHEN regexp_full_match(trim(field_4), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(field_4) AS DOUBLE) END AS screen_size,
  field_5 AS gpu,
  field_6 AS front_camera,
  field_7 AS rear_camera,
  field_8 AS color,
  field_9 AS security,
  field_10 AS bluetooth,
  field_11 AS battery_capacity,
  field_12 AS communication_port,
  field_13 AS brand,
  field_14 AS ram,
  field_15 AS cpu,
  field_16 AS operating_system,
  field_17 AS memory,
  field_18 AS chip,
  field_19 AS image,
  field_20 AS date
FROM r WHERE field_1 IS NOT NULL
