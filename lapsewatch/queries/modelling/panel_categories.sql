-- One row per panel row and category; `feature_no` is the category's place among the features.
SELECT policy_id, tenure_qtr, split, unnest([1, 2, 3, 4, 5, 6]) AS feature_no,
       unnest(['gender', 'premium_frequency', 'risk_state', 'underwriting_age', 'living_place',
               'acc_death_rider']) AS feature,
       unnest([gender, premium_frequency, risk_state, underwriting_age, living_place,
               acc_death_rider]) AS category
FROM ${build_policy_panel}
