WITH dated AS (
    SELECT trade_reference, trade_price, trade_quantity,
           lag(trade_price) OVER (ORDER BY day, trade_reference) AS prev_price,
           lag(trade_quantity) OVER (ORDER BY day, trade_reference) AS prev_qty
    FROM latest_trades WHERE day IS NOT NULL
)
SELECT t.trade_reference,
       coalesce(d.trade_price / nullif(d.prev_price, 0) - 1, 0.0) AS taux_changement_prix,
       coalesce(d.trade_quantity / nullif(d.prev_qty, 0) - 1, 0.0) AS taux_changement_volume
FROM latest_trades t LEFT JOIN dated d USING (trade_reference)
