WITH cases AS ${holdout_cases}
SELECT model_name, split, decile_no, decile, count(*) AS n_rows, avg(y_true) AS event_rate,
       if(max(cohort_rate) > 0, event_rate / max(cohort_rate), 'Infinity'::DOUBLE) AS lift
FROM ${ranked_cases} JOIN ${score_deciles} USING (model_name, split, case_id)
GROUP BY model_name, split, decile_no, decile
