SELECT date_trunc('hour', received_at) AS hour_start, coalesce(caller, '__NA__') AS caller,
       count(*) AS requests, count(*) - count(lapse_prob) AS rejected, avg(lapse_prob) AS mean_prob,
       count(*) FILTER (lapse_prob > 0.7) AS high_risk
FROM score_requests LEFT JOIN ${score_request_batch} USING (request_id)
GROUP BY 1, 2
