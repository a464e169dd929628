-- The stability index of `observed` (series, as_of_date, x) between consecutive dates of each series.
WITH runs AS (
    SELECT series, as_of_date, count(*) AS n, list(x ORDER BY x) FILTER (isfinite(x)) AS sorted
    FROM observed GROUP BY series, as_of_date
), pairs AS (
    SELECT series, as_of_date, n, lag(as_of_date) OVER earlier AS prior_date, lag(n) OVER earlier AS prior_n,
           lag([sorted[(len(sorted) - 1) * j // 10 + 1] FOR j IN range(1, 10)]) OVER earlier AS edges
    FROM runs
    WINDOW earlier AS (PARTITION BY series ORDER BY as_of_date)
    QUALIFY prior_date IS NOT NULL
), bins AS (
    SELECT p.series, p.as_of_date, prior_date, n, prior_n,
           if(isfinite(x), len([edge FOR edge IN edges IF edge < x]), -1) AS bin,
           greatest(count(*) FILTER (o.as_of_date = p.as_of_date) / n, 0.0001) AS a,
           greatest(count(*) FILTER (o.as_of_date = prior_date) / prior_n, 0.0001) AS e
    FROM pairs p JOIN observed o ON o.series = p.series AND o.as_of_date IN (p.as_of_date, prior_date)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT series, as_of_date, prior_date, n, prior_n, sum((a - e) * ln(a / e)) AS psi FROM bins GROUP BY ALL
