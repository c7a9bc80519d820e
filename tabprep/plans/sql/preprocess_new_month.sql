WITH counts AS (
    SELECT DISTINCT report_id, period, coalesce(COLUMNS(
        'watched|watched_open|watched_closed|suspected|suspected_treated|suspected_discharged|cases|in_care|recovered|deaths|isolated'
    ), 0)::DOUBLE FROM village_reports
), cells AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (report_id, period)) INTO NAME column_name VALUE x
), fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells WHERE period < (SELECT max(period) FROM counts) GROUP BY column_name
), capped AS (
    SELECT report_id, period, column_name, CASE
        WHEN column_name NOT IN ('cases', 'recovered', 'deaths') THEN x
        ELSE least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) END AS x
    FROM cells JOIN fences USING (column_name)
), fitted AS (
    SELECT column_name, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM capped WHERE period < (SELECT max(period) FROM counts) GROUP BY column_name
), scaled AS (
    SELECT report_id, period, column_name, CASE WHEN deviation = 0 THEN 0 ELSE (x - mean) / deviation END AS z
    FROM capped JOIN fitted USING (column_name) WHERE period = (SELECT max(period) FROM counts)
)
PIVOT scaled ON column_name IN (
    'watched', 'watched_open', 'watched_closed', 'suspected', 'suspected_treated', 'suspected_discharged',
    'cases', 'in_care', 'recovered', 'deaths', 'isolated') USING first(z)
