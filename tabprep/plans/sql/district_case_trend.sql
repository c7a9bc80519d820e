-- Cases per district over the seven days up to each report day and the seven before.
WITH cur AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM village_reports
  QUALIFY row_number() OVER (PARTITION BY upper(trim(unit_id)), upper(trim(district)), report_date
                             ORDER BY loaded_at DESC, report_id DESC) = 1),
seen AS (SELECT DISTINCT district_key, report_date FROM cur),
sums AS (
  SELECT s.district_key, s.report_date,
         CAST(sum(c.cases) FILTER (WHERE c.report_date > s.report_date - 7) AS BIGINT) AS cases_7d,
         CAST(sum(c.cases) FILTER (WHERE c.report_date <= s.report_date - 7) AS BIGINT) AS previous_7d
  FROM seen s JOIN cur c ON c.district_key = s.district_key
    AND c.report_date BETWEEN s.report_date - 13 AND s.report_date
  GROUP BY ALL)
SELECT *, CASE WHEN previous_7d > 0 THEN 100.0 * (cases_7d - previous_7d) / previous_7d END
         AS change_pct
FROM sums
