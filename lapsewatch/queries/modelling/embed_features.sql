WITH to_score AS (SELECT *, 'network_v3' AS model_name FROM ${build_policy_panel})
SELECT policy_id, tenure_qtr, input_vector FROM ${model_inputs}
