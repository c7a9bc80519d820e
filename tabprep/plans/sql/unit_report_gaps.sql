-- Per gazetteer unit and month, the report days on which the unit did not report.
WITH days AS (
  SELECT DISTINCT report_date AS d, year(report_date) * 100 + month(report_date) AS period
  FROM village_reports WHERE report_date IS NOT NULL),
own AS (SELECT DISTINCT upper(trim(unit_id)) AS unit_key, report_date AS d FROM village_reports),
grid AS (
  SELECT v.unit_id, days.period, days.d, own.d IS NOT NULL AS reported
  FROM (SELECT DISTINCT unit_id FROM villages) v CROSS JOIN days
  LEFT JOIN own ON own.unit_key = upper(trim(v.unit_id)) AND own.d = days.d),
months AS (
  SELECT period, unit_id, count(*) AS expected_days,
         count(*) FILTER (WHERE NOT reported) AS missing_days,
         coalesce(list(d ORDER BY d) FILTER (WHERE NOT reported), []) AS missing_dates
  FROM grid GROUP BY period, unit_id)
SELECT m.*,
       (SELECT count(*) FROM grid g WHERE g.unit_id = m.unit_id AND g.period <= m.period
          AND g.d > coalesce((SELECT max(h.d) FROM grid h WHERE h.unit_id = m.unit_id
                                AND h.period <= m.period AND h.reported), DATE '0001-01-01'))
         AS silent_days,
       NOT EXISTS (SELECT 1 FROM grid g WHERE g.unit_id = m.unit_id AND g.period >= m.period
                     AND g.reported) AS stopped
FROM months m
