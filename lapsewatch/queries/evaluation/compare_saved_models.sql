WITH to_score AS (
    SELECT *, unnest(['logreg_v3', 'network_v3']) AS model_name
    FROM ${build_policy_panel} WHERE split <> 'train'
), cases AS (
    SELECT {'model_name': model_name, 'split': split} AS cohort, [policy_id, tenure_qtr] AS tie,
           y_surrender_next AS y_true, score AS y_prob
    FROM ${model_scores}
)
SELECT unnest(cohort), n, base_rate, pr_auc, roc_auc, brier FROM ${cohort_measures}
