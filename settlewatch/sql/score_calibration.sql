WITH judged AS (
    SELECT p.model_version, p.suspension_probability AS score, CASE WHEN t.trade_status = 'OK' THEN 0 ELSE 1 END AS failed
    FROM (SELECT DISTINCT * FROM predictions) p JOIN latest_trades t USING (trade_reference)
    WHERE p.model_version IS NOT NULL AND p.suspension_probability BETWEEN 0 AND 1
      AND t.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR', 'OK')
)
SELECT v.model_version, b.bin, b.bin / 10.0::DOUBLE AS bin_start, count(j.score) AS scores, coalesce(sum(j.failed), 0) AS failures,
       avg(j.score) AS mean_score, sum(j.failed) / count(j.score)::DOUBLE AS observed_rate
FROM (SELECT DISTINCT model_version FROM judged) v
CROSS JOIN (SELECT range::INT AS bin FROM range(10)) b
LEFT JOIN judged j ON j.model_version = v.model_version AND j.score >= b.bin / 10.0::DOUBLE
                  AND (b.bin = 9 OR j.score < (b.bin + 1) / 10.0::DOUBLE)
GROUP BY 1, 2
