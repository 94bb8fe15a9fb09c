SELECT day, count(*) AS total, count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
       count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*) AS rate
FROM score_view WHERE trader_id = 'BPH001' AND day IS NOT NULL GROUP BY day
