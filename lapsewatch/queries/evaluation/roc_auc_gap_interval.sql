WITH cases AS (
    FROM ${holdout_cases}
    WHERE model_name IN ('logreg', 'network')
    QUALIFY count(*) OVER (PARTITION BY case_id, split, y_true) = 2
), ranked AS (
    -- A case's mid-rank among all cases, less that in its own class, counts the other class below it.
    SELECT *,
           (rank() OVER (whole ORDER BY y_prob) + count(*) OVER (whole ORDER BY y_prob)
            - rank() OVER (own ORDER BY y_prob) - count(*) OVER (own ORDER BY y_prob)) / 2
               / nullif(count(*) OVER whole - count(*) OVER own, 0) AS share_below
    FROM cases
    WINDOW whole AS (PARTITION BY model_name, split), own AS (PARTITION BY model_name, split, y_true)
), leads AS (
    SELECT split, y_true, sum(if(model_name = 'network', share_below, -share_below)) AS lead
    FROM ranked GROUP BY split, y_true, case_id
)
SELECT split, count(*) FILTER (y_true = 1) AS positives, count(*) FILTER (y_true = 0) AS negatives,
       avg(lead) FILTER (y_true = 1) AS roc_auc_gap,
       sqrt(var_samp(lead) FILTER (y_true = 1) / positives + var_samp(lead) FILTER (y_true = 0) / negatives)
           AS std_error,
       roc_auc_gap - 1.959964 * std_error AS gap_low, roc_auc_gap + 1.959964 * std_error AS gap_high
FROM leads GROUP BY split
HAVING positives > 1 AND negatives > 1
