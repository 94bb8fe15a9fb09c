SELECT trade_reference, ln(1 + trade_price) AS log_tradeprice,
       coalesce(trade_quantity / nullif(trade_price, 0), 0.0) AS ratio_volume_prix,
       isodow(day) - 1 AS day_of_week
FROM latest_trades
