WITH labels AS (
    FROM ${build_policy_panel}
    UNPIVOT (y FOR target IN (y_surrender_next, y_death_next, y_other_next, y_any_next))
), targets AS (
    SELECT unnest(['y_surrender_next', 'y_death_next', 'y_other_next', 'y_any_next']) AS target
)
SELECT t.target, count(y) AS n,
       count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
       n / nullif(2 * positives, 0) AS balanced_positive,
       n / nullif(2 * negatives, 0) AS balanced_negative,
       negatives / greatest(positives, 1) AS pos_weight
FROM targets t LEFT JOIN labels l ON t.target = l.target AND split = 'train'
GROUP BY t.target
