SELECT model_name, as_of_date,
       row_number() OVER (PARTITION BY model_name, as_of_date ORDER BY lapse_risk DESC, policy_id)
           AS contact_rank,
       policy_id, lapse_risk, agent_id, channel
FROM ${score_log_upsert} LEFT JOIN policies USING (policy_id)
QUALIFY contact_rank <= 1000
