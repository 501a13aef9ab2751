SELECT config_id, field_21,
  field_2 AS price_text, CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price,
  field_3 AS release_text, CASE WHEN regexp_full_match(trim(field_3), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( .*)?') THEN TRY_CAST(regexp_extract(trim(field_3), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END AS release_date,
  field_4 AS screen_text, CASE WHEN regexp_full_match(trim(field_4), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(field_4) AS DOUBLE) END AS screen_size,
  (CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(field_3), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( .*)?') THEN TRY_CAST(regexp_extract(trim(field_3), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END) IS NOT NULL
    AND (CASE WHEN regexp_full_match(trim(field_4), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(field_4) AS DOUBLE) END) IS NOT NULL AS valid
FROM raw_phones
