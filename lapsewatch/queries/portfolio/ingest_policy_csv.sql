WITH split_lines AS (
    SELECT line_id, file_name, line_text,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM policy_csv_lines
), data_lines AS (
    SELECT d.line_id, d.fields, [replace(lower(f), '.', '_') FOR f IN h.fields] AS names,
           d.well_quoted AND h.well_quoted AND len(d.fields) = len(h.fields) AS well_formed,
           row_number() OVER (ORDER BY d.line_id) AS line_no
    FROM split_lines d JOIN split_lines h ON d.file_name = h.file_name AND h.is_header
    WHERE NOT d.is_header AND d.line_text <> ''
), wanted AS (
    SELECT *, unnest(['policy_id', 'issue_date', 'duration', 'acc_death_rider', 'gender',
                      'premium_frequency', 'risk_state', 'underwriting_age', 'living_place',
                      'annual_premium', 'djia', 'termination_cause', 'surrender', 'death', 'other',
                      'allcause']) AS name
    FROM data_lines WHERE well_formed
), cells AS (
    SELECT line_id, line_no, name, list_contains(names, name) AS in_header,
           nullif(nullif(fields[list_position(names, name)], ''), 'NA') AS cell,
           if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(cell AS DOUBLE), NULL) AS number
    FROM wanted
), accepted AS (
    SELECT line_id, line_no, map(list(name), list(cell)) AS v
    FROM cells
    GROUP BY line_id, line_no
    HAVING bool_and(in_header AND coalesce(CASE
        WHEN cell IS NULL THEN true
        WHEN name = 'issue_date' THEN strftime(try_cast(cell AS DATE), '%Y-%m-%d') = cell
        WHEN name IN ('duration', 'annual_premium', 'djia') THEN isfinite(number)
        WHEN name = 'policy_id' THEN number = floor(number) AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN name IN ('surrender', 'death', 'other', 'allcause') THEN number = try_cast(number AS INT)
        ELSE true END, false))
)
SELECT line_id, coalesce(v['policy_id']::BIGINT, line_no) AS policy_id,
       v['policy_id'] IS NULL AS id_filled,
       v['issue_date']::DATE AS issue_date, v['duration']::DOUBLE AS duration_raw,
       v['acc_death_rider'] AS acc_death_rider, v['gender'] AS gender,
       v['premium_frequency'] AS premium_frequency, v['risk_state'] AS risk_state,
       v['underwriting_age'] AS underwriting_age, v['living_place'] AS living_place,
       v['annual_premium']::DOUBLE AS annual_premium, v['djia']::DOUBLE AS djia,
       v['termination_cause'] AS termination_cause,
       v['surrender']::INT AS surrender, v['death']::INT AS death,
       v['other']::INT AS other, v['allcause']::INT AS allcause
FROM accepted
