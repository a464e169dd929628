-- The rows of `book` with their duration unit and their times in quarters.
WITH cleaned AS (
    SELECT * REPLACE (if(isfinite(duration), duration, NULL) AS duration) FROM book
)
SELECT *,
       (SELECT quantile_cont(duration, 0.99) FROM cleaned) AS duration_p99,
       (SELECT if(quantile_cont(duration, 0.99) < 5, 100, 1) FROM cleaned) AS duration_scale,
       round(duration * (SELECT if(quantile_cont(duration, 0.99) < 5, 100, 1) FROM cleaned))::INT
           AS duration_qtr,
       4 * (2008 - year(issue_date)) + 4 - quarter(issue_date) + 1 AS quarters_until_censored
FROM cleaned
