WITH cases AS ${holdout_cases}
SELECT unnest(cohort), n, base_rate, pr_auc, roc_auc, brier, top_decile_rate AS precision_at_10,
       top_decile_rate, lift_at_decile
FROM ${cohort_measures}
