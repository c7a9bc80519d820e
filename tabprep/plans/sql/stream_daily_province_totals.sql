-- Daily totals per province over current versions of the reports.
WITH keyed AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM village_reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unit_key, district_key, report_date
                               ORDER BY loaded_at DESC, report_id DESC) AS rn
  FROM keyed)
SELECT report_date, upper(trim(province)) AS province_key, count(*) AS reports,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
FROM ranked WHERE rn = 1
GROUP BY 1, 2
