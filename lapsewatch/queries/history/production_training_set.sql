SELECT policy_id, as_of_date, last_day(as_of_date + INTERVAL 3 MONTH) AS horizon_end,
       if(year(as_of_date) <= 2006, 'train', if(year(as_of_date) = 2007, 'val', 'test')) AS split,
       gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider,
       tenure_qtr, annual_premium,
       if(effective_date <= horizon_end AND is_lapse, 1, 0) AS y_lapse_next_horizon,
       if(effective_date <= horizon_end, 1, 0) AS y_any_next
FROM ${scorable_snapshots} LEFT JOIN ${termination_upsert} USING (policy_id)
WHERE horizon_end <= DATE '2008-12-31' AND (effective_date IS NULL OR effective_date > as_of_date)
