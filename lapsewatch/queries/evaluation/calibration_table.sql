WITH cases AS ${holdout_cases},
sorted AS (SELECT cohort, list(y_prob ORDER BY y_prob) AS scores FROM cases GROUP BY cohort),
cuts AS (SELECT cohort, [scores[(len(scores) - 1) * j // 10 + 1] FOR j IN range(1, 10)] AS edges FROM sorted)
SELECT model_name, split, len([edge FOR edge IN edges IF edge < y_prob])::INT AS bin_no,
       count(*) AS n_rows, avg(y_prob) AS mean_score, avg(y_true) AS event_rate
FROM cases JOIN cuts USING (cohort)
GROUP BY 1, 2, 3
