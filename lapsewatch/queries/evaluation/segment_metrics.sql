WITH contacts AS (
    WITH cases AS (
        SELECT *, 1 AS cohort, [policy_id, tenure_qtr] AS tie
        FROM ${network_test_predictions} JOIN policies USING (policy_id)
    )
    SELECT tie, y_true, y_prob, (r <= k)::INT AS contacted,
           unnest(['gender', 'underwriting_age', 'living_place']) AS feature,
           unnest([gender, underwriting_age, living_place]) AS category
    FROM ${ranked_cases}
), cases AS MATERIALIZED (
    SELECT *, {'feature': feature, 'category': coalesce(category, '__NA__')} AS cohort FROM contacts
), rates AS (
    SELECT cohort, avg(contacted) AS contact_rate, avg(contacted) FILTER (y_true = 1) AS capture_rate
    FROM cases GROUP BY cohort
)
SELECT unnest(cohort), n, base_rate AS event_rate, mean_score, roc_auc, contact_rate, capture_rate
FROM ${cohort_measures} JOIN rates USING (cohort)
