WITH stability AS (SELECT as_of_date, max(psi) AS max_feature_psi FROM ${feature_psi} GROUP BY as_of_date),
unresolved AS (
    SELECT as_of_date, count(*) AS n_open FROM ${snapshot_exceptions} WHERE NOT resolved GROUP BY as_of_date
)
SELECT model_name, as_of_date, delivered, completeness, coalesce(n_open, 0) AS open_exceptions,
       max_feature_psi, d.mean_score, score_psi, pr_auc, brier, lift_at_decile,
       if(completeness < 0.98, ['incomplete'], []) || if(max_feature_psi > 0.1, ['feature_drift'], [])
           || if(score_psi > 0.1, ['score_drift'], []) AS alerts
FROM ${score_drift} d
LEFT JOIN ${run_completeness} USING (model_name, as_of_date)
LEFT JOIN ${matured_cohort_metrics} USING (model_name, as_of_date)
LEFT JOIN stability USING (as_of_date)
LEFT JOIN unresolved USING (as_of_date)
