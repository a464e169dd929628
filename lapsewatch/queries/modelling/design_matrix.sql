WITH cells AS ${panel_categories},
known AS (SELECT DISTINCT feature_no, category FROM cells WHERE split = 'train'),
blocks AS (
    SELECT policy_id, tenure_qtr,
           list((c.category IS NOT DISTINCT FROM k.category)::INT::DOUBLE
                ORDER BY feature_no, k.category NULLS LAST) AS indicators
    FROM cells c JOIN known k USING (feature_no)
    GROUP BY policy_id, tenure_qtr
)
SELECT policy_id, tenure_qtr, split, indicators || x_num AS features
FROM blocks JOIN ${standardised_numbers} USING (policy_id, tenure_qtr)
