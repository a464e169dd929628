WITH ids AS (
    SELECT policy_id, tenure_qtr, list(coalesce(category_id, 0) ORDER BY feature_no) AS x_cat
    FROM ${panel_categories} c
    LEFT JOIN ${category_vocabulary} v
        ON c.feature = v.feature AND coalesce(c.category, '__NA__') = v.category
    GROUP BY policy_id, tenure_qtr
)
SELECT policy_id, tenure_qtr, split, x_cat, x_num
FROM ids JOIN ${standardised_numbers} USING (policy_id, tenure_qtr)
