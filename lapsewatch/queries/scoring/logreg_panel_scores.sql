WITH to_score AS (SELECT *, 'logreg_v3' AS model_name FROM ${build_policy_panel})
SELECT policy_id, tenure_qtr, split, y_surrender_next AS y_true, score AS y_prob FROM ${model_scores}
