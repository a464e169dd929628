WITH inspected AS ${scorable_snapshots},
counts AS (SELECT as_of_date, feature, category, count(*) AS n FROM ${unknown_values} GROUP BY ALL)
SELECT *, n / (SELECT count(*) FROM inspected i WHERE i.as_of_date = c.as_of_date) AS share,
       min(as_of_date) OVER (PARTITION BY feature, category) AS first_date
FROM counts c
