WITH r AS (
    SELECT p.model_version, p.suspension_predicted AS predicted,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS actual
    FROM (SELECT DISTINCT * FROM predictions) p JOIN latest_trades t USING (trade_reference)
    WHERE p.suspension_probability IS NOT NULL AND p.model_version IS NOT NULL
),
grid AS (SELECT v.model_version, a.actual, b.predicted
         FROM (SELECT DISTINCT model_version FROM r WHERE actual IS NOT NULL) v,
              (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT g.model_version, g.actual, g.predicted,
       (SELECT count(*) FROM r WHERE r.model_version = g.model_version AND r.actual = g.actual AND r.predicted = g.predicted) AS rows
FROM grid g
