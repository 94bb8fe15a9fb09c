WITH d AS (
    SELECT security_id, day, max(alt_security_id) AS alt_security_id, max(instrument_type) AS instrument_type,
           max(market_segment) AS market_segment
    FROM latest_trades WHERE day IS NOT NULL GROUP BY security_id, day
),
m AS (
    SELECT security_id, sector, market_cap_tier FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY updated_at DESC) AS rn FROM security_master) WHERE rn = 1
)
SELECT ('0x' || substr(md5(d.security_id), 1, 15))::BIGINT AS security_key, d.security_id,
       arg_max(d.alt_security_id, d.day) FILTER (WHERE d.alt_security_id IS NOT NULL) AS alt_security_id,
       arg_max(d.instrument_type, d.day) FILTER (WHERE d.instrument_type IS NOT NULL) AS instrument_type,
       arg_max(d.market_segment, d.day) FILTER (WHERE d.market_segment IS NOT NULL) AS market_segment,
       any_value(m.sector) AS sector, any_value(m.market_cap_tier) AS market_cap_tier,
       min(d.day) AS first_seen_date, max(d.day) AS last_seen_date
FROM d LEFT JOIN m USING (security_id)
GROUP BY d.security_id
