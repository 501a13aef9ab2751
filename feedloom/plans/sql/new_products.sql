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
daily AS (
  SELECT product_key, retailer, day, min(price) AS price FROM r
  WHERE product_key IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
firsts AS (
  SELECT product_key, retailer, min(day) AS first_day FROM daily GROUP BY ALL
)
SELECT f.product_key, f.retailer, f.first_day, d.price AS first_price,
  f.first_day = min(f.first_day) OVER (PARTITION BY f.product_key) AS first_overall
FROM firsts f JOIN daily d
  ON d.product_key = f.product_key AND d.retailer = f.retailer AND d.day = f.first_day
