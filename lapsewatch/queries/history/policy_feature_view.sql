WITH dated_rows AS ${scorable_snapshots}
SELECT policy_id, as_of_date, gender, premium_frequency, risk_state, underwriting_age, living_place,
       acc_death_rider, tenure_qtr, annual_premium, product_type, agent_id, channel,
       days_past_due, missed_count, reversal_count, reinstatement_count,
       calls, complaints, portal_visits, change_requests, term_years, months_to_level_end,
       coalesce(conversion_window_open, false) AS conversion_window_open,
       coalesce(reprice_in_next_horizon, false) AS reprice_in_next_horizon,
       unemployment_rate, interest_rate, inflation_rate, market_return
FROM dated_rows
LEFT JOIN (SELECT product_code, product_type FROM products) USING (product_code)
LEFT JOIN (SELECT policy_id, agent_id, channel FROM policies) USING (policy_id)
LEFT JOIN ${payment_features} USING (policy_id, as_of_date)
LEFT JOIN ${service_features} USING (policy_id, as_of_date)
LEFT JOIN ${term_features} USING (policy_id, as_of_date)
LEFT JOIN ${releases_in_effect} USING (as_of_date)
