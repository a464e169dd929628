WITH cases AS ${holdout_cases},
capacities AS (SELECT * EXCLUDE (k), unnest([1, 5, 10]) AS k_percent FROM ${ranked_cases}),
sized AS (
    SELECT *, n * k_percent AS hundredths,
           greatest(1, hundredths // 100 + if(hundredths % 100 > 50 OR hundredths % 200 = 150, 1, 0)) AS k
    FROM capacities
)
SELECT model_name, split, k_percent, k, (sum(y_true) FILTER (r <= k))::BIGINT AS hits,
       min(y_prob) FILTER (r <= k) AS cutoff_score, hits / k AS precision_at_k,
       hits / nullif(sum(y_true), 0) AS capture_rate,
       if(avg(y_true) > 0, hits / k / avg(y_true), 'Infinity'::DOUBLE) AS lift
FROM sized
GROUP BY model_name, split, k_percent, k
