-- Training rows are those without a run date.
WITH population AS (
    SELECT * EXCLUDE (as_of_date) FROM ${build_policy_panel} WHERE split = 'train'
    UNION ALL BY NAME FROM ${scorable_snapshots}
), categories AS (
    FROM population UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider))
), vocabulary AS (
    SELECT unnest(cat_cols) AS feature, unnest(cat_values) AS known FROM saved_models WHERE model_name = 'network_v3'
), numbers AS (
    SELECT as_of_date, unnest(['tenure_qtr', 'annual_premium']) AS feature, unnest([tenure_qtr, annual_premium]) AS x
    FROM population
), sorted_numbers AS (
    SELECT feature, list(x ORDER BY x) FILTER (isfinite(x)) AS sorted FROM numbers WHERE as_of_date IS NULL GROUP BY 1
), deciles AS (
    SELECT feature, [sorted[(len(sorted) - 1) * j // 10 + 1] FOR j IN range(1, 10)] AS edges FROM sorted_numbers
), binned AS (
    SELECT as_of_date, feature, coalesce(list_position(known, coalesce(cell, '__NA__')), 0) AS bin
    FROM categories JOIN vocabulary USING (feature)
    UNION ALL
    SELECT as_of_date, feature, if(isfinite(x), len([edge FOR edge IN edges IF edge < x]), -1)
    FROM numbers JOIN deciles USING (feature)
), shares AS (
    SELECT as_of_date, feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY as_of_date, feature) AS share
    FROM binned GROUP BY 1, 2, 3
), compared AS (
    SELECT run.as_of_date, feature, bin,
           greatest(max(share) FILTER (s.as_of_date IS NOT NULL), 0.0001) AS a,
           greatest(max(share) FILTER (s.as_of_date IS NULL), 0.0001) AS e
    FROM (SELECT DISTINCT as_of_date FROM shares) run
    JOIN shares s ON coalesce(s.as_of_date, run.as_of_date) = run.as_of_date
    GROUP BY 1, 2, 3
)
SELECT as_of_date, feature, sum((a - e) * ln(a / e)) AS psi FROM compared GROUP BY 1, 2
