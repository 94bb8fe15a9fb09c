SELECT trade_reference, day, strftime(day, '%Y-%m') AS month, dayname(day) AS day_name,
       (isodow(day) - 1)::INT AS day_of_week, strftime(day, '%Y%m%d')::BIGINT AS date_key
FROM latest_trades
