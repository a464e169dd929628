SELECT DISTINCT ON (policy_id, as_of_date)
       policy_id, as_of_date, snapshot_id, extracted_at, admin_system, policy_status, product_code,
       issue_date, tenure_qtr, gender, premium_frequency, risk_state, underwriting_age, living_place,
       acc_death_rider, annual_premium, premium_usd, paid_to_date
FROM policy_snapshots
WHERE policy_id IS NOT NULL
ORDER BY extracted_at DESC, snapshot_id DESC
