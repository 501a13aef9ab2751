WITH r AS (
  SELECT *,
    CASE WHEN starts_with(raw_table, 'raw_phone_') THEN substr(raw_table, 11) ELSE raw_table END AS retailer,
    CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(trim(field_20) AS DATE) END AS day,
    CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price,
    NULLIF(lower(regexp_replace(trim(nfc_normalize(field_1)), '\s+', ' ', 'g')), '') AS product_key,
    CASE WHEN trim(field_21) = '' THEN NULL
         WHEN regexp_replace(trim(field_21), '^0+', '') = '' THEN '0'
         ELSE regexp_replace(trim(field_21), '^0+', '') END AS listing_key,
    NULLIF(lower(trim(field_13)), '') AS brand
  FROM raw_phones
),
long AS (
  SELECT retailer, 'price' AS column_name, field_2 AS text, field_2 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END) IS NULL AS bad FROM r
  UNION ALL SELECT retailer, 'release_date' AS column_name, field_3 AS text, field_3 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(field_3), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( .*)?') THEN TRY_CAST(regexp_extract(trim(field_3), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END) IS NULL AS bad FROM r
  UNION ALL SELECT retailer, 'screen_size' AS column_name, field_4 AS text, field_4 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(field_4), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(field_4) AS DOUBLE) END) IS NULL AS bad FROM r
  UNION ALL SELECT retailer, 'date' AS column_name, field_20 AS text, field_20 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( .*)?') THEN TRY_CAST(regexp_extract(trim(field_20), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END) IS NULL AS bad FROM r
)
SELECT retailer, column_name, count(*) AS rows, count(*) FILTER (WHERE text IS NULL) AS null_values,
  count(*) FILTER (WHERE bad) AS invalid, count(DISTINCT text) FILTER (WHERE bad) AS distinct_invalid,
  min(text) FILTER (WHERE bad) AS first_invalid
FROM long GROUP BY retailer, column_name
