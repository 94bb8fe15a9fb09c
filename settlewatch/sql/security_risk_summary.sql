SELECT security_id, count(*) AS total,
       count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
       count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS actual,
       avg(suspension_probability) AS mean_score,
       count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*) AS predicted_rate
FROM score_view GROUP BY security_id
