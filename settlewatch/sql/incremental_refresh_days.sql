WITH t AS (SELECT try_strptime(trade_date, '%Y-%m-%d')::DATE AS d, 1 AS a, 0 AS b FROM trades
           WHERE received_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
           UNION ALL
           SELECT try_strptime(trade_date, '%Y-%m-%d')::DATE, 0, 1 FROM predictions
           WHERE predicted_at > TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT d AS trade_day, sum(a)::BIGINT AS new_trade_rows, sum(b)::BIGINT AS new_score_rows FROM t WHERE d IS NOT NULL GROUP BY d
