WITH bands AS (
    SELECT model_name, as_of_date, least(floor(10 * lapse_risk), 9)::INT AS band, count(*) AS n,
           avg(lapse_risk) AS mean_score
    FROM ${score_log_upsert}
    GROUP BY 1, 2, 3
)
SELECT *, n / sum(n) OVER (PARTITION BY model_name, as_of_date) AS share FROM bands
