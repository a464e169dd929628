SELECT request_id, received_at, lapse_prob IS NOT NULL AS accepted, lapse_prob,
       (SELECT model_version FROM saved_models WHERE model_name = 'network_v3') AS model_version
FROM score_requests LEFT JOIN ${score_request_batch} USING (request_id)
