WITH top AS (
    SELECT security_id FROM score_view GROUP BY security_id
    ORDER BY count(*) FILTER (WHERE suspension_predicted = 1) DESC, security_id LIMIT 20
)
SELECT t.security_id,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 1) AS m01,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 2) AS m02,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 3) AS m03,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 4) AS m04,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 5) AS m05,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 6) AS m06,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 7) AS m07,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 8) AS m08,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 9) AS m09,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 10) AS m10,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 11) AS m11,
       avg(s.suspension_probability) FILTER (WHERE month(s.day) = 12) AS m12
FROM top t LEFT JOIN score_view s ON s.security_id = t.security_id AND year(s.day) = 2025
GROUP BY t.security_id
