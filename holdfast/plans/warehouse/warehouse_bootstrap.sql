SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, day(d)::INT AS day, dayofweek(d)::INT + 1 AS day_of_week, isodow(d) > 5 AS is_weekend,
       (SELECT count(*) FROM daily_activity WHERE activity_date = d::DATE) AS activity_rows
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days (d)
