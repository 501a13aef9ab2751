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
), daily AS (
  SELECT retailer, listing_key, day, min(price) AS price
  FROM r WHERE listing_key IS NOT NULL AND day IS NOT NULL
  GROUP BY retailer, listing_key, day
),
priced AS (
  SELECT *, lag(price) OVER (PARTITION BY retailer, listing_key ORDER BY day) AS prev
  FROM daily WHERE price IS NOT NULL
),
starts AS (SELECT * FROM priced WHERE prev IS NULL OR prev <> price)
SELECT retailer, listing_key, day AS valid_from,
  CAST(lead(day) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, price,
  lead(day) OVER w IS NULL AS current
FROM starts WINDOW w AS (PARTITION BY retailer, listing_key ORDER BY day)
