WITH l AS (
    SELECT trader_id, count(*) AS total,
           count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
           count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR')) AS confirmed,
           count(*) FILTER (WHERE trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')) AS settled,
           avg(suspension_probability) AS mean_score
    FROM score_view WHERE trader_id IS NOT NULL GROUP BY trader_id
)
SELECT trader_id, total, flagged, confirmed, settled, mean_score,
       flagged::DOUBLE / total AS predicted_rate,
       confirmed::DOUBLE / nullif(settled, 0) AS actual_rate,
       dense_rank() OVER (ORDER BY flagged::DOUBLE / total DESC)::INT AS risk_rank
FROM l
