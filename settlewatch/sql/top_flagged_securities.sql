SELECT row_number() OVER (ORDER BY flagged DESC, security_id)::INT AS rank, security_id, total, flagged, mean_score, predicted_rate
FROM (SELECT security_id, count(*) AS total,
             count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
             avg(suspension_probability) AS mean_score,
             count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*) AS predicted_rate
      FROM score_view GROUP BY security_id)
QUALIFY rank <= 15
