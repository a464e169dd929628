WITH aged AS (
    SELECT *, date_diff('month', issue_date, as_of_date) AS m
    FROM ${scorable_snapshots} JOIN products USING (product_code)
    WHERE product_type = 'Term'
), scheduled AS (
    SELECT *, if(reprice_months > 0,
                 generate_series(12 * level_years, 12 * level_years + m + reprice_months, reprice_months),
                 [12 * level_years]) AS repricings
    FROM aged
)
SELECT policy_id, as_of_date, term_years,
       if(12 * term_years < m, 0, 12 * term_years - m)::INT AS months_to_renewal,
       ((months_to_renewal + 2) // 3)::INT AS quarters_to_renewal,
       if(12 * level_years < m, 0, 12 * level_years - m)::INT AS months_to_level_end,
       coalesce(m < 12 * conversion_years, false) AS conversion_window_open,
       (list_min([due FOR due IN repricings IF due > m]) - m)::INT AS months_to_reprice,
       coalesce(months_to_reprice <= 3, false) AS reprice_in_next_horizon,
       if(reprice_in_next_horizon, rate_increase_percent, NULL) AS rate_increase_percent
FROM scheduled
