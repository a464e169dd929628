-- The rows of `cases` with their rank `r` among the `n` of their cohort, whose top decile has `k` rows.
SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY y_prob DESC, tie) AS r,
       count(*) OVER (PARTITION BY cohort) AS n,
       greatest(1, n // 10 + if(n % 10 > 5 OR n % 20 = 15, 1, 0)) AS k,
       avg(y_true) OVER (PARTITION BY cohort) AS cohort_rate
FROM cases
