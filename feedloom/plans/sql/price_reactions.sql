-- For each ordered pair of retailers: the leader's changes, and those that the follower repeats within a week.
WITH r AS (
  SELECT CASE WHEN starts_with(raw_table, 'raw_phone_') THEN substr(raw_table, 11) ELSE raw_table END AS retailer,
    NULLIF(lower(regexp_replace(trim(nfc_normalize(field_1)), '\s+', ' ', 'g')), '') AS product_key,
    CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(field_20) AS DATE) END AS day,
    CASE WHEN regexp_full_match(trim(field_2), '[+-]?[0-9]+') THEN TRY_CAST(trim(field_2) AS INTEGER) END AS price
  FROM raw_phones
), daily AS (
  SELECT retailer, product_key, day, min(price)::BIGINT AS price FROM r
  WHERE product_key IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT retailer, product_key, day, sign(price - before) AS direction
  FROM (SELECT *, lag(price) OVER (PARTITION BY retailer, product_key ORDER BY day) AS before FROM daily) WHERE price <> before
), sold AS (SELECT DISTINCT retailer, product_key FROM daily
), pairs AS (
  SELECT DISTINCT a.retailer AS leader, b.retailer AS follower FROM sold a JOIN sold b USING (product_key) WHERE a.retailer <> b.retailer
), led AS (
  SELECT c.retailer AS leader, s.retailer AS follower,
    (SELECT min(f.day - c.day) FROM changes f WHERE f.retailer = s.retailer AND f.product_key = c.product_key
       AND f.direction = c.direction AND f.day BETWEEN c.day + 1 AND c.day + 7) AS after
  FROM changes c JOIN sold s ON s.product_key = c.product_key AND s.retailer <> c.retailer
)
SELECT p.leader, p.follower, count(l.leader) AS changes, count(l.after) AS followed, avg(l.after) AS avg_days
FROM pairs p LEFT JOIN led l ON l.leader = p.leader AND l.follower = p.follower GROUP BY p.leader, p.follower
