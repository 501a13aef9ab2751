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
  SELECT retailer, 'field_1' AS field, field_1 AS value FROM r
  UNION ALL SELECT retailer, 'field_2' AS field, field_2 AS value FROM r
  UNION ALL SELECT retailer, 'field_3' AS field, field_3 AS value FROM r
  UNION ALL SELECT retailer, 'field_4' AS field, field_4 AS value FROM r
  UNION ALL SELECT retailer, 'field_5' AS field, field_5 AS value FROM r
  UNION ALL SELECT retailer, 'field_6' AS field, field_6 AS value FROM r
  UNION ALL SELECT retailer, 'field_7' AS field, field_7 AS value FROM r
  UNION ALL SELECT retailer, 'field_8' AS field, field_8 AS value FROM r
  UNION ALL SELECT retailer, 'field_9' AS field, field_9 AS value FROM r
  UNION ALL SELECT retailer, 'field_10' AS field, field_10 AS value FROM r
  UNION ALL SELECT retailer, 'field_11' AS field, field_11 AS value FROM r
  UNION ALL SELECT retailer, 'field_12' AS field, field_12 AS value FROM r
  UNION ALL SELECT retailer, 'field_13' AS field, field_13 AS value FROM r
  UNION ALL SELECT retailer, 'field_14' AS field, field_14 AS value FROM r
  UNION ALL SELECT retailer, 'field_15' AS field, field_15 AS value FROM r
  UNION ALL SELECT retailer, 'field_16' AS field, field_16 AS value FROM r
  UNION ALL SELECT retailer, 'field_17' AS field, field_17 AS value FROM r
  UNION ALL SELECT retailer, 'field_18' AS field, field_18 AS value FROM r
  UNION ALL SELECT retailer, 'field_19' AS field, field_19 AS value FROM r
  UNION ALL SELECT retailer, 'field_20' AS field, field_20 AS value FROM r
  UNION ALL SELECT retailer, 'field_21' AS field, field_21 AS value FROM r
)
SELECT retailer, field, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS blanks,
  count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM long GROUP BY retailer, field
