WITH cases AS (
    SELECT {'model_name': model_name, 'as_of_date': as_of_date} AS cohort, policy_id AS tie,
           lapse_risk AS y_prob, (outcome = 'lapsed')::INT AS y_true
    FROM ${stream_delayed_labels}
    WHERE outcome <> 'already_ended' AND as_of_date < DATE '2008-10-01'
)
SELECT unnest(cohort), positives AS lapses, mean_score, n, base_rate, pr_auc, roc_auc, brier, lift_at_decile
FROM ${cohort_measures}
