-- For each `as_of_date` in `dated_rows`, the latest release of the latest quarter published by then.
SELECT DISTINCT ON (as_of_date) *
FROM (SELECT DISTINCT as_of_date FROM dated_rows) JOIN macro_releases ON published_on <= as_of_date
ORDER BY quarter_end DESC, published_on DESC
