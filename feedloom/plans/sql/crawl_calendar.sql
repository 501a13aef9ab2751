WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(field_20), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(trim(field_20) AS DATE) END AS day
  FROM raw_phones
),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM r),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span WHERE lo IS NOT NULL
),
w AS (
  SELECT d,
    CAST(d - (isodow(d) % 7) * INTERVAL 1 DAY AS DATE) AS sunday_start,
    CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS monday_start,
    CAST((dayofyear(d) - (isodow(d) - 1) + 9) // 7 AS INTEGER) AS week_monday
  FROM days
)
SELECT
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk,
  d AS full_date,
  CAST(d - DATE '2005-01-01' AS INTEGER) AS day_since_2005,
  CAST(date_diff('month', DATE '2005-01-01', d) AS INTEGER) AS month_since_2005,
  dayname(d) AS day_of_week,
  monthname(d) AS calendar_month,
  CAST(year(d) AS INTEGER) AS calendar_year,
  strftime(d, '%Y-%m') AS calendar_year_month,
  CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  CAST((dayofyear(sunday_start) - 1) // 7 + 1 AS INTEGER) AS week_of_year_sunday,
  CAST(year(sunday_start) AS VARCHAR) || '-' || lpad(CAST((dayofyear(sunday_start) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS year_week_sunday,
  sunday_start AS week_sunday_start,
  week_monday AS week_of_year_monday,
  CAST(year(d) AS VARCHAR) || '-' || lpad(CAST(week_monday AS VARCHAR), 2, '0') AS year_week_monday,
  monday_start AS week_monday_start,
  CASE WHEN month(d) = 12 AND day(d) = 25 THEN 'Christmas'
       WHEN month(d) = 1 AND day(d) = 1 THEN 'New Year'
       WHEN month(d) = 7 AND day(d) = 4 THEN 'Independence Day'
       ELSE 'None' END AS holiday,
  CASE WHEN isodow(d) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM w
