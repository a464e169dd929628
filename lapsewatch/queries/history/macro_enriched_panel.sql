WITH dated_rows AS (SELECT policy_id, tenure_qtr, as_of_date FROM ${build_policy_panel})
SELECT * FROM dated_rows LEFT JOIN ${releases_in_effect} USING (as_of_date)
