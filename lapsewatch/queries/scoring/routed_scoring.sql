WITH to_score AS (
    SELECT s.*, t.months_to_level_end,
           if(t.policy_id IS NULL, 'permanent', 'term') AS family,
           if(t.policy_id IS NULL, 'network_v3', 'network_term_v1') AS model_name
    FROM ${scorable_snapshots} s
    LEFT JOIN ${term_features} t ON s.policy_id = t.policy_id AND s.as_of_date = t.as_of_date
)
SELECT policy_id, as_of_date, family, model_name, model_version, score AS lapse_risk FROM ${model_scores}
