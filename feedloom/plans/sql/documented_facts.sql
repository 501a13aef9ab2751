-- Fact rows by the documented layout, whose fields start with the listing's own id.
SELECT CASE WHEN starts_with(raw_table, 'raw_phone_') THEN substr(raw_table, 11) ELSE raw_table END AS retailer,
  field_21 AS id, field_1 AS name,
  CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price,
  CASE WHEN regexp_full_match(trim(field_3), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( .*)?') THEN TRY_CAST(regexp_extract(trim(field_3), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END AS release_date,
  CASE WHEN regexp_full_match(trim(field_4), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(field_4) AS DOUBLE) END AS screen_size,
  field_5 AS gpu, field_6 AS front_camera, field_7 AS rear_camera, field_8 AS color, field_9 AS security, field_10 AS bluetooth,
  field_11 AS battery_capacity, field_12 AS communication_port, field_13 AS brand, field_14 AS ram, field_15 AS cpu,
  field_16 AS operating_system, field_17 AS memory, field_18 AS chip, field_19 AS image,
  CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND TRY_CAST(trim(field_20) AS DATE) >= DATE '2010-01-01'
       THEN CAST(strftime(TRY_CAST(trim(field_20) AS DATE), '%Y%m%d') AS INTEGER) END AS date_id
FROM raw_phones WHERE field_21 IS NOT NULL
