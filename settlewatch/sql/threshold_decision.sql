SELECT trade_reference, round(suspension_probability, 4) AS probability_4,
       CASE WHEN suspension_probability IS NULL THEN NULL WHEN suspension_probability >= 0.5 THEN 1 ELSE 0 END AS predicted,
       CASE WHEN suspension_probability IS NULL THEN NULL WHEN suspension_probability >= 0.5 THEN 'HIGH RISK' ELSE 'LOW RISK' END AS risk_label
FROM score_view
