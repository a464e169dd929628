SELECT row_number() OVER (ORDER BY policy_id) AS policy_id,
       issue_date,
       if(isfinite(duration), duration, NULL) AS duration,
       nullif(nullif(acc_death_rider, ''), 'NA') AS acc_death_rider,
       nullif(nullif(gender, ''), 'NA') AS gender,
       nullif(nullif(premium_frequency, ''), 'NA') AS premium_frequency,
       nullif(nullif(risk_state, ''), 'NA') AS risk_state,
       nullif(nullif(underwriting_age, ''), 'NA') AS underwriting_age,
       nullif(nullif(living_place, ''), 'NA') AS living_place,
       if(isfinite(annual_premium), annual_premium, NULL) AS annual_premium,
       if(isfinite(djia), djia, NULL) AS djia,
       nullif(nullif(termination_cause, ''), 'NA') AS termination_cause,
       surrender, death, other, allcause
FROM policies
