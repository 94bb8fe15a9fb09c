SELECT min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS scored_days
FROM (SELECT try_strptime(trade_date, '%Y-%m-%d')::DATE AS d FROM predictions) WHERE d IS NOT NULL
