WITH cases AS ${holdout_cases}
SELECT model_name, split, case_id, y_prob, r AS score_rank,
       if(r = 1, 1, ceil(10 * (r - 1) / (n - 1)))::INT AS decile_no, 'D' || decile_no AS decile
FROM ${ranked_cases}
