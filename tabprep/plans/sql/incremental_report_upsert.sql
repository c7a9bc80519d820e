-- Current version per (unit_key, district_key, report_date): latest loaded_at, then larger report_id.
WITH keyed AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM village_reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unit_key, district_key, report_date
                               ORDER BY loaded_at DESC, report_id DESC) AS rn
  FROM keyed)
SELECT unit_key, district_key, report_date, report_id, period, unit_id, province, city, district,
       unit_name, watched, watched_open, watched_closed, suspected, suspected_treated,
       suspected_discharged, cases, in_care, recovered, deaths, isolated, notes, source_file,
       loaded_at
FROM ranked WHERE rn = 1
