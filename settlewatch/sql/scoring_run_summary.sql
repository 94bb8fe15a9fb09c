SELECT source_file,
       coalesce(string_agg(DISTINCT model_version, ',' ORDER BY model_version), '') AS model_versions,
       count(*) AS rows, count(suspension_probability) AS scored,
       count(*) FILTER (WHERE suspension_predicted = 1) AS flagged,
       count(*) FILTER (WHERE suspension_predicted = 1)::DOUBLE / count(*) AS flagged_share,
       min(predicted_at) AS first_predicted_at, max(predicted_at) AS last_predicted_at
FROM (SELECT DISTINCT * FROM predictions) GROUP BY source_file
