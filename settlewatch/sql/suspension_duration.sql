WITH s AS (
    SELECT trade_status, try_strptime(settlement_date, '%Y-%m-%d')::DATE AS due, try_strptime(settled_date, '%Y-%m-%d')::DATE AS done,
           coalesce(done <= DATE '2025-12-31', false) AS over, greatest(0, if(over, done, DATE '2025-12-31') - due) AS days
    FROM latest_trades WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') AND due <= DATE '2025-12-31'
),
lengths AS (
    SELECT trade_status, days::INT AS days_late, count(*) AS ended,
           (SELECT count(*) FROM s o WHERE o.trade_status = s.trade_status AND o.days >= s.days) AS at_risk
    FROM s WHERE over GROUP BY trade_status, days
)
SELECT trade_status, days_late, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM lengths b WHERE b.trade_status = a.trade_status AND b.days_late <= a.days_late) AS still_open_share
FROM lengths a
