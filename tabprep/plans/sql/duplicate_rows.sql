-- Rows whose report key occurs more than once.
SELECT * EXCLUDE (n) FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY unit_id, district, report_date) AS n FROM village_reports)
WHERE n > 1
