WITH ordered AS (
    SELECT trade_reference, security_id, day,
           avg(settlement_amount) OVER (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling
    FROM latest_trades
),
filled AS (
    SELECT trade_reference, rolling,
           last_value(rolling IGNORE NULLS) OVER (ORDER BY security_id, day NULLS LAST, trade_reference
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
    FROM ordered
)
SELECT trade_reference,
       coalesce(rolling, carried, (SELECT avg(rolling) FROM ordered)) AS liquidite_volume_5j,
       (SELECT avg(rolling) FROM ordered) AS moyenne_volume_5j
FROM filled
