WITH p AS (
    SELECT DISTINCT trade_reference, predicted_at, suspension_probability, suspension_predicted, model_version
    FROM predictions WHERE trade_reference IN (SELECT trade_reference FROM latest_trades WHERE day IS NOT NULL)
),
first_row AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY trade_reference ORDER BY predicted_at) = 1),
lv AS (SELECT trade_reference, arg_max(suspension_probability, predicted_at) AS v
       FROM p WHERE suspension_probability IS NOT NULL GROUP BY 1),
ld AS (SELECT p.trade_reference, max(p.predicted_at) FILTER (WHERE p.suspension_probability <> lv.v) AS last_diff
       FROM p JOIN lv USING (trade_reference) WHERE p.suspension_probability IS NOT NULL GROUP BY 1),
st AS (SELECT p.* FROM p JOIN ld USING (trade_reference)
       WHERE p.suspension_probability IS NOT NULL AND (ld.last_diff IS NULL OR p.predicted_at > ld.last_diff)
       QUALIFY row_number() OVER (PARTITION BY p.trade_reference ORDER BY p.predicted_at) = 1)
SELECT t.trade_reference,
       coalesce(st.suspension_probability, f.suspension_probability) AS suspension_probability,
       CASE WHEN st.trade_reference IS NULL OR st.predicted_at = f.predicted_at THEN f.suspension_predicted ELSE st.suspension_predicted END AS suspension_predicted,
       CASE WHEN st.trade_reference IS NULL OR st.predicted_at = f.predicted_at THEN f.model_version ELSE st.model_version END AS model_version,
       CASE WHEN st.trade_reference IS NULL OR st.predicted_at = f.predicted_at THEN f.predicted_at ELSE st.predicted_at END AS predicted_at,
       NOT (st.trade_reference IS NULL OR st.predicted_at = f.predicted_at) AS updated
FROM latest_trades t LEFT JOIN first_row f USING (trade_reference) LEFT JOIN st USING (trade_reference)
WHERE t.day IS NOT NULL
