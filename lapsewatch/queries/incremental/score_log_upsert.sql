SELECT DISTINCT ON (policy_id, as_of_date, model_name)
       policy_id, as_of_date, model_name, lapse_risk, model_version, feature_version, scored_at, run_id
FROM score_log
WHERE isfinite(lapse_risk) AND lapse_risk BETWEEN 0 AND 1
ORDER BY scored_at DESC, run_id DESC
