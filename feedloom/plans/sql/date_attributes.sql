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
days AS (SELECT day AS d, count(*) AS rows FROM r WHERE day IS NOT NULL GROUP BY day)
SELECT d AS full_date, rows,
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk,
  dayname(d) AS day_of_week,
  CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_monday_start,
  CAST((dayofyear(d) - (isodow(d) - 1) + 9) // 7 AS INTEGER) AS week_of_year_monday,
  CASE WHEN month(d) = 12 AND day(d) = 25 THEN 'Christmas'
       WHEN month(d) = 1 AND day(d) = 1 THEN 'New Year'
       WHEN month(d) = 7 AND day(d) = 4 THEN 'Independence Day'
       ELSE 'None' END AS holiday,
  CASE WHEN isodow(d) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  d BETWEEN DATE '2010-01-01' AND DATE '2025-12-31' AS in_calendar
FROM days
