-- Days on which a product's lowest price is below that of every earlier day.
WITH priced AS (
  SELECT NULLIF(lower(regexp_replace(trim(nfc_normalize(field_1)), '\s+', ' ', 'g')), '') AS product_key,
    CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(field_20) AS DATE) END AS day,
    CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price,
    CASE WHEN starts_with(raw_table, 'raw_phone_') THEN substr(raw_table, 11) ELSE raw_table END AS retailer
  FROM raw_phones
), lows AS (
  SELECT product_key, day, min(price) AS price, arg_min(retailer, (price, retailer)) AS retailer
  FROM priced WHERE product_key IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
  GROUP BY product_key, day
), compared AS (
  SELECT *, min(price) OVER (PARTITION BY product_key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
  FROM lows
)
SELECT product_key, day, price, retailer, previous_low FROM compared WHERE price < previous_low
