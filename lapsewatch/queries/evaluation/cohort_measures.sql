-- The quality measures of `cases` per cohort. ROC-AUC comes from the rank sum of the positives.
WITH placed AS (
    SELECT *, avg(y_true) OVER (PARTITION BY cohort ORDER BY y_prob DESC) AS precision_here,
           rank() OVER (PARTITION BY cohort ORDER BY y_prob)
               + (count(*) OVER (PARTITION BY cohort, y_prob) - 1) / 2 AS mid_rank
    FROM ${ranked_cases}
)
SELECT cohort, sum(y_true)::BIGINT AS positives, avg(y_prob) AS mean_score,
       count(*) AS n, avg(y_true) AS base_rate,
       coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS pr_auc,
       coalesce((avg(mid_rank) FILTER (y_true = 1) - (positives + 1) / 2) / nullif(count(*) - positives, 0),
                'NaN'::DOUBLE) AS roc_auc,
       avg((y_prob - y_true) ** 2) AS brier,
       avg(y_true) FILTER (r <= k) AS top_decile_rate,
       if(base_rate > 0, top_decile_rate / base_rate, 'Infinity'::DOUBLE) AS lift_at_decile
FROM placed
GROUP BY cohort
