WITH to_score AS (SELECT *, 'network_v3' AS model_name FROM ${build_policy_panel} WHERE split = 'test')
SELECT policy_id, tenure_qtr, y_surrender_next AS y_true, score AS y_prob FROM ${model_scores}
