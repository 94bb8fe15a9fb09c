WITH r AS (
    SELECT p.model_version, p.suspension_predicted AS predicted,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS actual
    FROM (SELECT DISTINCT * FROM predictions) p JOIN latest_trades t USING (trade_reference)
    WHERE p.suspension_probability IS NOT NULL AND p.model_version IS NOT NULL
),
c AS (
    SELECT model_version,
           count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
    FROM r WHERE actual IS NOT NULL GROUP BY model_version
)
SELECT model_version, tp, fp, fn, tn,
       round(coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0), 4) AS precision,
       round(coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0), 4) AS recall,
       round(coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1,
       (tp::DOUBLE / nullif(tp + fn, 0) + tn::DOUBLE / nullif(tn + fp, 0)) / 2 AS auc_hard
FROM c
