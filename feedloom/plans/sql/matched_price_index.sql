-- Chained monthly index: the geometric mean change of the products priced in both months.
WITH r AS (
  SELECT CASE WHEN starts_with(raw_table, 'raw_phone_') THEN substr(raw_table, 11) ELSE raw_table END AS retailer,
    NULLIF(lower(regexp_replace(trim(nfc_normalize(field_1)), '\s+', ' ', 'g')), '') AS product_key,
    CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN date_trunc('month', TRY_CAST(trim(field_20) AS DATE))::DATE END AS month,
    CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price
  FROM raw_phones
), monthly AS (
  SELECT retailer, month, product_key, avg(price) AS price FROM r
  WHERE product_key IS NOT NULL AND month IS NOT NULL AND price > 0 GROUP BY ALL
), months AS (
  SELECT retailer, month, lag(month) OVER (PARTITION BY retailer ORDER BY month) AS month_before
  FROM (SELECT DISTINCT retailer, month FROM monthly)
), steps AS (
  SELECT m.retailer, m.month, count(*) AS products, count(o.price) AS matched, avg(ln(m.price / o.price)) AS step
  FROM monthly m JOIN months s ON s.retailer = m.retailer AND s.month = m.month
  LEFT JOIN monthly o ON o.retailer = m.retailer AND o.product_key = m.product_key AND o.month = s.month_before
  GROUP BY m.retailer, m.month
)
SELECT retailer, month, products, matched, 100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY retailer ORDER BY month)) AS price_index
FROM steps
