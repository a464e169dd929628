WITH book AS (SELECT *, 1 AS horizon FROM policies),
numbers AS (
    SELECT unnest(['tenure_qtr', 'annual_premium', 'djia']) AS feature, policy_id,
           unnest([tenure_qtr, annual_premium, djia]) AS x
    FROM ${policy_quarters} WHERE split = 'train'
)
SELECT feature, count(x) AS n, count(policy_id) - count(x) AS n_missing, avg(x) AS num_mean,
       if(count(DISTINCT x) > 1, stddev_pop(x), 1) AS num_std
FROM (SELECT unnest(['tenure_qtr', 'annual_premium', 'djia']) AS feature) LEFT JOIN numbers USING (feature)
GROUP BY feature
