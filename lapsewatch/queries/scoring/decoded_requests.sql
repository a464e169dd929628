-- Every request with its typed fields, which are null where they fail, and its faults.
WITH documents AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body
    FROM score_requests
), texts AS (
    SELECT *,
           [if(json_type(body, name) = 'VARCHAR', json_extract_string(body, name), NULL)
            FOR name IN ['gender', 'premium_frequency', 'risk_state', 'underwriting_age', 'living_place',
                         'acc_death_rider']] AS categories,
           [if(regexp_full_match(json_extract_string(body, name), '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
               try_cast(json_extract_string(body, name) AS DOUBLE), NULL)
            FOR name IN ['tenure_qtr', 'annual_premium']] AS numbers
    FROM documents
), typed AS (
    SELECT request_id, received_at, caller, body,
           if(numbers[1] >= 1 AND numbers[1] = floor(numbers[1]), try_cast(numbers[1] AS BIGINT), NULL)
               AS tenure_qtr,
           categories[1] AS gender, categories[2] AS premium_frequency, categories[3] AS risk_state,
           categories[4] AS underwriting_age, categories[5] AS living_place,
           categories[6] AS acc_death_rider,
           if(isfinite(numbers[2]), numbers[2], NULL) AS annual_premium
    FROM texts
)
SELECT * EXCLUDE (body),
       if(body IS NULL, ['payload'], [fault FOR fault IN [
           if(tenure_qtr IS NULL, 'tenure_qtr', NULL),
           if(gender IS NULL, 'gender', NULL),
           if(premium_frequency IS NULL, 'premium_frequency', NULL),
           if(risk_state IS NULL, 'risk_state', NULL),
           if(underwriting_age IS NULL, 'underwriting_age', NULL),
           if(living_place IS NULL, 'living_place', NULL),
           if(acc_death_rider IS NULL, 'acc_death_rider', NULL),
           if(annual_premium IS NULL, 'annual_premium', NULL)
       ] IF fault IS NOT NULL]) AS faults
FROM typed
