WITH hazards AS (
    SELECT coalesce(premium_frequency, '__NA__') AS premium_frequency, tenure_qtr, count(*) AS at_risk,
           avg(y_surrender_next) AS surrender_hazard, avg(y_death_next) AS death_hazard,
           avg(y_other_next) AS other_hazard, avg(y_any_next) AS any_hazard
    FROM ${build_policy_panel}
    GROUP BY 1, 2
), survived AS (
    SELECT *, coalesce(product(1 - any_hazard) OVER (
                  PARTITION BY premium_frequency ORDER BY tenure_qtr
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS entering
    FROM hazards
)
SELECT * EXCLUDE (entering), entering * (1 - any_hazard) AS persistency,
       sum(entering * surrender_hazard) OVER (PARTITION BY premium_frequency ORDER BY tenure_qtr)
           AS cumulative_surrender
FROM survived
