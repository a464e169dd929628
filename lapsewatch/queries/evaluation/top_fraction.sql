WITH cases AS ${holdout_cases}
SELECT model_name, split, case_id, r AS score_rank, y_prob, y_true FROM ${ranked_cases} WHERE r <= k
