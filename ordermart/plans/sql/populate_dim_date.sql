-- The stored calendar extended to 2024-01-01 .. 2027-12-31 (new days keyed after the maximum).
WITH days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) t(d)
), new_days AS (
    SELECT full_date FROM days WHERE full_date NOT IN (SELECT full_date FROM dim_date)
), keyed AS (
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date) AS date_id,
           full_date FROM new_days
)
SELECT date_id, full_date, year, quarter, month, month_name, week, day, day_of_week, day_name,
       is_weekend, is_holiday FROM dim_date
UNION ALL
SELECT date_id, full_date, year(full_date)::INTEGER, quarter(full_date)::INTEGER, month(full_date)::INTEGER,
       monthname(full_date), week(full_date)::INTEGER, day(full_date)::INTEGER,
       (isodow(full_date) - 1)::INTEGER, dayname(full_date), isodow(full_date) >= 6, false
FROM keyed
