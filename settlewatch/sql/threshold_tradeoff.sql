WITH judged AS (
    SELECT p.model_version, p.suspension_probability AS score, CASE WHEN t.trade_status = 'OK' THEN 0 ELSE 1 END AS failed
    FROM (SELECT DISTINCT * FROM predictions) p JOIN latest_trades t USING (trade_reference)
    WHERE p.model_version IS NOT NULL AND p.suspension_probability BETWEEN 0 AND 1
      AND t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')
),
c AS (
    SELECT model_version, pct::INT AS threshold_pct, count(*) FILTER (WHERE score >= pct / 100.0::DOUBLE) AS flagged,
           count(*) FILTER (WHERE score >= pct / 100.0::DOUBLE AND failed = 1) AS caught,
           count(*) FILTER (WHERE score < pct / 100.0::DOUBLE AND failed = 1) AS missed,
           count(*) FILTER (WHERE score >= pct / 100.0::DOUBLE AND failed = 0) AS false_alarms
    FROM judged, (SELECT range AS pct FROM range(5, 100, 5)) GROUP BY ALL
)
SELECT *, coalesce(caught / nullif(caught + missed, 0)::DOUBLE, 0) AS recall, coalesce(caught / nullif(flagged, 0)::DOUBLE, 0) AS precision
FROM c
