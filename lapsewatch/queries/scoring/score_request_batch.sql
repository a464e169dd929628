WITH to_score AS (SELECT *, 'network_v3' AS model_name FROM ${decoded_requests} WHERE len(faults) = 0)
SELECT request_id, tenure_qtr, gender, premium_frequency, risk_state, underwriting_age, living_place,
       acc_death_rider, annual_premium, score AS lapse_prob
FROM ${model_scores}
