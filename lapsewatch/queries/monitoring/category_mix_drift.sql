WITH enriched AS (SELECT s.*, channel FROM ${scorable_snapshots} s LEFT JOIN policies USING (policy_id)),
cells AS (
    FROM enriched UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider,
        product_code, channel))
), pairs AS (
    SELECT as_of_date, count(*) AS total, lag(as_of_date) OVER (ORDER BY as_of_date) AS prior_date,
           lag(count(*)) OVER (ORDER BY as_of_date) AS prior_total
    FROM enriched GROUP BY as_of_date
)
SELECT p.as_of_date, feature, coalesce(cell, '__NA__') AS category, prior_date,
       count(*) FILTER (c.as_of_date = p.as_of_date) AS n,
       count(*) FILTER (c.as_of_date = prior_date) AS prior_n,
       n / total AS share, prior_n / prior_total AS prior_share, share - prior_share AS share_change
FROM pairs p JOIN cells c ON c.as_of_date IN (p.as_of_date, prior_date)
WHERE prior_date IS NOT NULL
GROUP BY 1, 2, 3, 4, total, prior_total
