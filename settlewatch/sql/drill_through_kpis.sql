WITH r AS (
    SELECT s.suspension_probability, t.trade_time,
           CASE WHEN s.trade_status IN ('FLAR', 'RFSL', 'SFSL', 'PLAR') THEN 1 WHEN s.trade_status = 'OK' THEN 0 END AS is_suspension
    FROM score_view s LEFT JOIN latest_trades t USING (trade_reference)
)
SELECT count(*) AS rows, avg(suspension_probability) AS mean_score,
       count(*) FILTER (WHERE is_suspension = 1) AS confirmed,
       coalesce(count(*) FILTER (WHERE is_suspension = 1)::DOUBLE / nullif(count(is_suspension), 0), 0.0) AS confirmed_share,
       count(*) FILTER (WHERE try_cast(split_part(trade_time, ':', 1) AS INT) > 15
                         OR (try_cast(split_part(trade_time, ':', 1) AS INT) = 15 AND try_cast(split_part(trade_time, ':', 2) AS INT) > 0)) AS after_cutoff
FROM r
