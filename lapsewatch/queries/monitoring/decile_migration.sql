WITH cases AS (
    SELECT *, {'model_name': model_name, 'as_of_date': as_of_date} AS cohort, policy_id AS tie,
           lapse_risk AS y_prob, 0 AS y_true
    FROM ${score_log_upsert}
), deciles AS (
    SELECT model_name, as_of_date, policy_id, if(r = 1, 1, ceil(10 * (r - 1) / (n - 1)))::INT AS decile
    FROM ${ranked_cases}
), pairs AS (
    SELECT *, lag(as_of_date) OVER (PARTITION BY model_name ORDER BY as_of_date) AS prior_date
    FROM (SELECT DISTINCT model_name, as_of_date FROM cases)
    QUALIFY prior_date IS NOT NULL
), earlier AS (
    SELECT p.*, policy_id, decile
    FROM pairs p JOIN deciles d ON d.model_name = p.model_name AND d.as_of_date = prior_date
), moves AS (
    SELECT model_name, as_of_date, prior_date, coalesce(earlier.decile, 0) AS prior_decile_no,
           coalesce(later.decile, 0) AS decile_no, count(*) AS n
    FROM earlier
    FULL JOIN (FROM pairs JOIN deciles USING (model_name, as_of_date)) later
        USING (model_name, as_of_date, prior_date, policy_id)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY model_name, as_of_date, prior_decile_no) AS share FROM moves
