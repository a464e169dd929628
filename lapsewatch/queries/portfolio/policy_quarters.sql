-- The panel of `book`, whose column `horizon` is the horizon in quarters, with the market column.
WITH expanded AS (
    SELECT *, unnest(generate_series(1, coalesce(duration_qtr, quarters_until_censored) - horizon))
                  AS tenure_qtr
    FROM ${survival_times}
), dated AS (
    SELECT *, (issue_date + to_months((3 * (tenure_qtr - 1))::INT))::DATE AS as_of_date,
           allcause = 1 AND duration_qtr > tenure_qtr AND duration_qtr <= tenure_qtr + horizon AS ends
    FROM expanded
)
SELECT policy_id, issue_date, tenure_qtr, as_of_date,
       gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider,
       if(isfinite(annual_premium), annual_premium, NULL) AS annual_premium,
       if(isfinite(djia), djia, NULL) AS djia,
       year(as_of_date) AS as_of_year, quarter(as_of_date) AS as_of_quarter,
       if(as_of_year <= 2006, 'train', if(as_of_year = 2007, 'val', 'test')) AS split,
       if(ends AND surrender = 1, 1, 0) AS y_surrender_next,
       if(ends AND death = 1, 1, 0) AS y_death_next,
       if(ends AND other = 1, 1, 0) AS y_other_next,
       if(ends, 1, 0) AS y_any_next
FROM dated
