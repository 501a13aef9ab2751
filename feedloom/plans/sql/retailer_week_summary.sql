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
SELECT retailer, CAST(day - (isodow(day) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
  count(*) AS rows, count(DISTINCT lower(trim(field_1))) AS products,
  count(*) FILTER (WHERE isodow(day) IN (6, 7)) AS weekend_rows, avg(price) AS avg_price
FROM r
WHERE field_1 IS NOT NULL AND day BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
GROUP BY ALL
