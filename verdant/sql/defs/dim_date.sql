SELECT CAST(d AS DATE) AS date_day, year(d) AS year, month(d) AS month, day(d) AS day,
       dayofyear(d) AS day_of_year, strftime(d, '%Y-%m') AS year_month,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'winter' WHEN month(d) IN (3, 4, 5) THEN 'spring'
            WHEN month(d) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       month(d) * 100 + day(d) BETWEEN 615 AND 831 AS in_summer_window
FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
