SELECT row_number() OVER (ORDER BY flagged DESC, trader_id)::INT AS rank, trader_id, flagged
FROM (SELECT trader_id, count(*) AS flagged FROM score_view
      WHERE suspension_predicted = 1 AND trader_id IS NOT NULL GROUP BY trader_id)
QUALIFY rank <= 10
