WITH cases AS ${holdout_cases}
SELECT DISTINCT model_name, split, dense_rank() OVER at_least AS point_no, y_prob AS threshold,
       avg(y_true) OVER at_least AS precision_at,
       coalesce(sum(y_true) OVER at_least / nullif(sum(y_true) OVER (PARTITION BY cohort), 0), 1)
           AS recall_at
FROM cases
WINDOW at_least AS (PARTITION BY cohort ORDER BY y_prob DESC)
UNION
SELECT model_name, split, 0, NULL, 1, 0 FROM cases
