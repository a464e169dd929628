WITH cases AS (
    SELECT *, {'model_name': model_name, 'as_of_date': as_of_date} AS cohort, policy_id AS tie,
           lapse_risk AS y_prob, 0 AS y_true
    FROM ${score_log_upsert}
), observed AS (
    SELECT model_name AS series, as_of_date, lapse_risk AS x FROM cases
), levels AS (
    SELECT model_name, as_of_date, count(*) AS n, avg(lapse_risk) AS mean_score,
           median(lapse_risk) AS median_score, avg(lapse_risk) FILTER (r <= k) AS top_decile_mean,
           avg((lapse_risk > 0.7)::INT) AS share_above
    FROM ${ranked_cases} GROUP BY model_name, as_of_date
)
SELECT l.*, prior_date, psi AS score_psi
FROM levels l LEFT JOIN ${population_stability} p ON series = model_name AND p.as_of_date = l.as_of_date
