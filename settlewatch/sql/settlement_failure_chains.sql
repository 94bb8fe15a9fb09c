WITH RECURSIVE o AS (
    SELECT *, try_strptime(settlement_date, '%Y-%m-%d')::DATE AS due, try_strptime(settled_date, '%Y-%m-%d')::DATE AS done
    FROM latest_trades WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OPEN')
),
e AS (
    SELECT security_id, upper(trim(trader_id)) AS a, upper(trim(counterparty_id)) AS b, due
    FROM o WHERE due < DATE '2025-12-31' AND (done IS NULL OR done > DATE '2025-12-31')
      AND trader_id IS NOT NULL AND counterparty_id IS NOT NULL
),
u AS (SELECT security_id, a, b FROM e UNION SELECT security_id, b, a FROM e),
reach(security_id, a, b) AS (
    SELECT * FROM u UNION SELECT r.security_id, r.a, u.b FROM reach r JOIN u ON u.security_id IS NOT DISTINCT FROM r.security_id AND u.a = r.b
),
c AS (SELECT security_id, a, least(a, min(b)) AS root FROM reach GROUP BY 1, 2),
n AS (SELECT security_id, root, count(*) AS participants FROM c GROUP BY 1, 2),
k AS (
    SELECT c.security_id, c.root, count(*) AS unsettled_trades, min(due) AS oldest_due_date
    FROM e JOIN c ON c.security_id IS NOT DISTINCT FROM e.security_id AND c.a = e.a GROUP BY 1, 2
)
SELECT n.security_id, n.root AS first_participant, participants, unsettled_trades, oldest_due_date
FROM n JOIN k ON k.security_id IS NOT DISTINCT FROM n.security_id AND k.root = n.root
