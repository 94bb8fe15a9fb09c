WITH g AS (SELECT ((2 * sum(round(suspension_probability * 10000)::BIGINT) + 10 * count(suspension_probability)) // (20 * count(suspension_probability)))::DOUBLE / 10 AS mean_score_pct FROM score_view WHERE day IS NOT NULL)
SELECT mean_score_pct,
       CASE WHEN mean_score_pct IS NULL THEN NULL WHEN mean_score_pct < 25 THEN 'low' WHEN mean_score_pct < 50 THEN 'moderate'
            WHEN mean_score_pct < 75 THEN 'elevated' ELSE 'high' END AS band
FROM g
