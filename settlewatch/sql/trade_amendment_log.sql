WITH long AS (
    UNPIVOT (
        SELECT DISTINCT trade_reference, received_at,
               COLUMNS(lambda c: c NOT IN ('trade_reference', 'received_at'))::VARCHAR
        FROM trades
    ) ON COLUMNS(* EXCLUDE (trade_reference, received_at)) INTO NAME column_name VALUE v
),
versions AS (SELECT DISTINCT trade_reference, received_at FROM trades),
names AS (SELECT DISTINCT column_name FROM long),
grid AS (
    SELECT trade_reference, received_at, column_name, v
    FROM versions CROSS JOIN names LEFT JOIN long USING (trade_reference, received_at, column_name)
),
steps AS (
    SELECT *, lag(v) OVER w AS old, lag(received_at) OVER w AS previous_at,
           column_name IN ('settlement_amount', 'trade_price', 'trade_quantity', 'market_volume') AS numeric
    FROM grid WINDOW w AS (PARTITION BY trade_reference, column_name ORDER BY received_at)
)
SELECT trade_reference, received_at AS changed_at, column_name, previous_at,
       CASE WHEN NOT numeric THEN old END AS old_text, CASE WHEN NOT numeric THEN v END AS new_text,
       CASE WHEN numeric THEN old::DOUBLE END AS old_number, CASE WHEN numeric THEN v::DOUBLE END AS new_number
FROM steps WHERE previous_at IS NOT NULL AND old IS DISTINCT FROM v
