SELECT split, count(*) AS n, avg(y_surrender_next) AS surrender_rate
FROM ${build_policy_panel}
GROUP BY split
