WITH d AS (
    SELECT day, count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*) AS predicted_rate,
           count(DISTINCT trader_id) FILTER (WHERE suspension_predicted = 1) AS high_risk_participants,
           avg(suspension_probability) AS avg_score
    FROM score_view WHERE day IS NOT NULL GROUP BY day
)
SELECT day, predicted_rate,
       CASE WHEN predicted_rate > 0.10 THEN 'red' WHEN predicted_rate > 0.05 THEN 'amber' ELSE 'green' END AS rate_alert,
       high_risk_participants,
       CASE WHEN high_risk_participants > 5 THEN 'red' ELSE 'green' END AS participants_alert,
       avg_score,
       CASE WHEN avg_score IS NULL THEN NULL WHEN avg_score > 0.5 THEN 'red' ELSE 'green' END AS score_alert
FROM d
