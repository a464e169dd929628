-- Each panel row's two numbers as z-scores of the training period.
WITH moments AS ${numeric_moments}
SELECT policy_id, tenure_qtr, split,
       [(SELECT (tenure_qtr - num_mean) / num_std FROM moments WHERE feature = 'tenure_qtr'),
        (SELECT coalesce((annual_premium - num_mean) / num_std, 0)
         FROM moments WHERE feature = 'annual_premium')] AS x_num
FROM ${build_policy_panel}
