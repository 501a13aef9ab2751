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
)
SELECT retailer,
  row_number() OVER (PARTITION BY retailer ORDER BY field_1 NULLS FIRST, field_2 NULLS FIRST, field_3 NULLS FIRST, field_4 NULLS FIRST, field_5 NULLS FIRST, field_6 NULLS FIRST, field_7 NULLS FIRST, field_8 NULLS FIRST, field_9 NULLS FIRST, field_10 NULLS FIRST, field_11 NULLS FIRST, field_12 NULLS FIRST, field_13 NULLS FIRST, field_14 NULLS FIRST, field_15 NULLS FIRST, field_16 NULLS FIRST, field_17 NULLS FIRST, field_18 NULLS FIRST, field_19 NULLS FIRST, field_20 NULLS FIRST, field_21 NULLS FIRST) AS id,
  field_20 AS date,
  CASE WHEN day BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
       THEN CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) END AS date_id
FROM r WHERE field_1 IS NOT NULL
