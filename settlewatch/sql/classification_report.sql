WITH r AS (
    SELECT p.model_version, p.suspension_predicted AS predicted,
           CASE WHEN t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN t.trade_status = 'OK' THEN 0 END AS actual
    FROM (SELECT DISTINCT * FROM predictions) p JOIN latest_trades t USING (trade_reference)
    WHERE p.suspension_probability IS NOT NULL AND p.model_version IS NOT NULL
),
c AS (
    SELECT model_version,
           count(*) FILTER (WHERE actual = 1 AND predicted = 1)::DOUBLE AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE actual = 1 AND predicted = 0)::DOUBLE AS fn, count(*) FILTER (WHERE actual = 0 AND predicted = 0)::DOUBLE AS tn
    FROM r WHERE actual IS NOT NULL GROUP BY model_version
),
m AS (
    SELECT model_version, tn + fp AS s0, tp + fn AS s1,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0,
           coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS acc
    FROM c
)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT model_version, '1', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT model_version, 'accuracy', acc, acc, acc, (s0 + s1)::BIGINT FROM m
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM m
UNION ALL SELECT model_version, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), (s0 + s1)::BIGINT FROM m
