WITH seen AS (
    SELECT DISTINCT feature, coalesce(category, '__NA__') AS category
    FROM ${panel_categories} WHERE split = 'train'
), numbered AS (
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) AS category_id
    FROM seen WHERE category <> '__UNK__'
    UNION ALL
    SELECT unnest(['gender', 'premium_frequency', 'risk_state', 'underwriting_age', 'living_place',
                   'acc_death_rider']), '__UNK__', 0
)
SELECT *, count(*) OVER (PARTITION BY feature) AS cardinality,
       least(8, greatest(2, (cardinality + 1) // 2))::INT AS embedding_width
FROM numbered
