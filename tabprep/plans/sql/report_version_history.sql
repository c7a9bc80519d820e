-- Versions of each daily report in load order, with the time each was valid.
WITH keyed AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM (SELECT DISTINCT * FROM village_reports))
SELECT report_id, unit_key, district_key, report_date,
       CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(report_id) OVER w IS NULL AS is_current,
       cases, recovered, deaths, cases - lag(cases) OVER w AS cases_change
FROM keyed
WINDOW w AS (PARTITION BY unit_key, district_key, report_date ORDER BY loaded_at, report_id)
