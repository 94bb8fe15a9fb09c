WITH r AS (
    SELECT p.model_version, p.suspension_probability AS prob,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS actual
    FROM (SELECT DISTINCT * FROM predictions) p JOIN latest_trades t USING (trade_reference)
    WHERE p.suspension_probability IS NOT NULL AND p.model_version IS NOT NULL
),
ranked AS (SELECT model_version, actual, rank() OVER (PARTITION BY model_version ORDER BY prob) AS lo,
                  count(*) OVER (PARTITION BY model_version, prob) AS ties
           FROM r WHERE actual IS NOT NULL),
agg AS (SELECT model_version, count(*) FILTER (WHERE actual = 1) AS positives, count(*) FILTER (WHERE actual = 0) AS negatives,
               sum(CASE WHEN actual = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum
        FROM ranked GROUP BY model_version)
SELECT model_version, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives::DOUBLE * negatives) END AS auc
FROM agg
