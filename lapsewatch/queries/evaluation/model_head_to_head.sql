WITH cases AS (
    FROM ${holdout_cases}
    WHERE model_name IN ('logreg', 'network')
    QUALIFY count(*) OVER (PARTITION BY case_id, split, y_true) = 2
), measures AS (
    SELECT unnest(cohort), * FROM ${cohort_measures}
), tops AS (
    SELECT split, count(*) - count(DISTINCT case_id) AS shared_top,
           count(*) FILTER (model_name = 'logreg' AND y_true = 1) AS logreg_hits,
           count(*) FILTER (model_name = 'network' AND y_true = 1) AS network_hits
    FROM ${ranked_cases} WHERE r <= k GROUP BY split
)
SELECT split, a.n, a.pr_auc - b.pr_auc AS pr_auc_gap,
       if(isfinite(a.roc_auc), a.roc_auc - b.roc_auc, NULL) AS roc_auc_gap,
       a.brier - b.brier AS brier_gap,
       if(isfinite(a.lift_at_decile), a.lift_at_decile - b.lift_at_decile, NULL) AS lift_gap,
       shared_top, logreg_hits, network_hits
FROM measures a JOIN measures b USING (split) JOIN tops USING (split)
WHERE a.model_name = 'network' AND b.model_name = 'logreg'
