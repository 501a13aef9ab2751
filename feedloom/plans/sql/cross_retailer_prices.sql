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
per AS (
  SELECT product_key, day, retailer, min(price) AS price FROM r
  WHERE product_key IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
  GROUP BY product_key, day, retailer
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_key, day ORDER BY price, retailer) AS rk,
    count(*) OVER (PARTITION BY product_key, day) AS n,
    max(price) OVER (PARTITION BY product_key, day) AS worst
  FROM per
)
SELECT product_key, day, CAST(n AS INTEGER) AS retailers, retailer AS best_retailer,
  price AS best_price, worst AS worst_price, worst - price AS spread
FROM ranked WHERE rk = 1 AND n >= 2
