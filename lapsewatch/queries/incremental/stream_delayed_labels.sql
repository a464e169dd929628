SELECT policy_id, as_of_date, model_name, lapse_risk,
       CASE WHEN effective_date <= as_of_date THEN 'already_ended'
            WHEN effective_date <= last_day(as_of_date + INTERVAL 3 MONTH)
                THEN if(is_lapse, 'lapsed', 'other_exit')
            WHEN last_day(as_of_date + INTERVAL 3 MONTH) > DATE '2008-12-31' THEN 'pending'
            ELSE 'stayed' END AS outcome
FROM ${score_log_upsert} LEFT JOIN ${termination_upsert} USING (policy_id)
