WITH t AS (
    SELECT *, try_strptime(settlement_date, '%Y-%m-%d')::DATE AS due, upper(trim(trader_id)) AS tr, upper(trim(counterparty_id)) AS cp,
           trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') AS failed
    FROM latest_trades
),
links AS (
    SELECT DISTINCT least(a.trade_reference, b.trade_reference) AS x, greatest(a.trade_reference, b.trade_reference) AS y
    FROM t a JOIN t b ON a.matched_trade_ref = b.trade_reference AND a.trade_reference <> b.trade_reference
),
pairs AS (
    SELECT x AS first_reference, y AS second_reference, false AS missing_leg,
           NOT (coalesce(a.matched_trade_ref = y, false) AND coalesce(b.matched_trade_ref = x, false)) AS one_sided_link,
           coalesce(a.settlement_type = b.settlement_type, false) AS same_side,
           coalesce(a.security_id <> b.security_id, false) AS security_differs,
           coalesce(a.trade_quantity <> b.trade_quantity, false) AS quantity_differs,
           coalesce(a.trade_price <> b.trade_price, false) AS price_differs,
           coalesce(a.settlement_amount <> b.settlement_amount, false) AS amount_differs,
           coalesce(a.trade_currency <> b.trade_currency, false) AS currency_differs,
           coalesce(a.due <> b.due, false) AS due_date_differs,
           coalesce(a.tr <> b.cp, false) OR coalesce(b.tr <> a.cp, false) AS participants_differ,
           coalesce(a.failed AND b.trade_status = 'OK', false) OR coalesce(b.failed AND a.trade_status = 'OK', false) AS one_leg_failed
    FROM links JOIN t a ON a.trade_reference = x JOIN t b ON b.trade_reference = y
)
SELECT * FROM pairs
WHERE one_sided_link OR same_side OR security_differs OR quantity_differs OR price_differs OR amount_differs OR currency_differs
   OR due_date_differs OR participants_differ OR one_leg_failed
UNION ALL
SELECT trade_reference, matched_trade_ref, true, false, false, false, false, false, false, false, false, false, false
FROM t WHERE matched_trade_ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t b WHERE b.trade_reference = t.matched_trade_ref)
