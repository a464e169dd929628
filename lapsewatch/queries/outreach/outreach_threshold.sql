SELECT model_name, as_of_date, policy_id, lapse_risk, model_version, agent_id, channel
FROM ${score_log_upsert} LEFT JOIN policies USING (policy_id)
WHERE lapse_risk > 0.7
