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
active AS (SELECT DISTINCT retailer, listing_key, day FROM r
           WHERE listing_key IS NOT NULL AND day IS NOT NULL),
flags AS (
  SELECT retailer, day,
    day = min(day) OVER (PARTITION BY retailer, listing_key) AS is_new,
    day = max(day) OVER (PARTITION BY retailer, listing_key) AS is_end
  FROM active
),
per AS (SELECT retailer, day, count(*) AS active, count(*) FILTER (WHERE is_new) AS new,
               count(*) FILTER (WHERE is_end) AS ended FROM flags GROUP BY ALL),
days AS (SELECT DISTINCT retailer, day FROM r WHERE day IS NOT NULL)
SELECT d.retailer, d.day, coalesce(p.active, 0) AS active, coalesce(p.new, 0) AS new,
  coalesce(p.ended, 0) AS ended
FROM days d LEFT JOIN per p USING (retailer, day)
