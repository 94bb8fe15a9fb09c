WITH ordered AS (
    SELECT trade_reference, security_id, day,
           avg(settlement_amount) OVER (PARTITION BY security_id ORDER BY day NULLS LAST, trade_reference
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling
    FROM latest_trades
),
filled AS (
    SELECT trade_reference,
           coalesce(rolling,
                    last_value(rolling IGNORE NULLS) OVER (ORDER BY security_id, day NULLS LAST, trade_reference
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    (SELECT avg(rolling) FROM ordered)) AS liquidite_volume_5j
    FROM ordered
)
SELECT s.security_id, avg(f.liquidite_volume_5j) AS mean_liquidity, avg(s.suspension_probability) AS mean_score,
       count(*) FILTER (WHERE s.suspension_predicted = 1) AS flagged
FROM score_view s JOIN filled f USING (trade_reference)
GROUP BY s.security_id
