SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date,
       (isodow(d) - 1)::BIGINT AS day_of_week, day(d)::BIGINT AS day_of_month,
       strftime(d, '%U')::BIGINT AS week_of_year, month(d)::BIGINT AS month, quarter(d)::BIGINT AS quarter,
       year(d)::BIGINT AS year, dayname(d) AS day_name, monthname(d) AS month_name,
       isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday_date FROM market_holidays WHERE NOT partial_day) AS is_trading_day
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS r(d)
