WITH first_notices AS (
    SELECT policy_id, min(reported_at)::DATE AS reported_on
    FROM terminations WHERE cause IN ('lapse', 'surrender') GROUP BY 1
), lapses AS (
    SELECT (date_trunc('quarter', effective_date) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end, reported_on,
           (SELECT max(reported_at)::DATE FROM terminations) AS feed_end,
           unnest([0, 30, 60, 90, 180, 365]) AS days_waited
    FROM ${termination_upsert} JOIN first_notices USING (policy_id) WHERE is_lapse
)
SELECT quarter_end, days_waited, count(*) AS lapses,
       IF(quarter_end + days_waited <= feed_end, count(*) FILTER (reported_on <= quarter_end + days_waited), NULL) AS reported,
       reported / count(*) AS reported_share, quarter_end + 365 <= feed_end AS is_mature
FROM lapses GROUP BY quarter_end, days_waited, feed_end
