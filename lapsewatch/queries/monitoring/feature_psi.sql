WITH observed AS (
    SELECT as_of_date, unnest(['tenure_qtr', 'annual_premium', 'days_past_due']) AS series,
           unnest([tenure_qtr, annual_premium,
                   if(as_of_date < paid_to_date, 0, as_of_date - paid_to_date)]) AS x
    FROM ${scorable_snapshots}
)
SELECT as_of_date, series AS feature, prior_date, n, prior_n, psi FROM ${population_stability}
