-- Monthly cases per unit ranked within their period: 100 * average rank of ties / non-null count.
WITH keyed AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM village_reports),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_key, district_key, report_date
                                 ORDER BY loaded_at DESC, report_id DESC) AS rn
    FROM keyed) WHERE rn = 1),
monthly AS (
  SELECT period, unit_key, district_key, CAST(sum(cases) AS BIGINT) AS cases
  FROM cur GROUP BY period, unit_key, district_key)
SELECT period, unit_key, district_key, cases,
       CASE WHEN cases IS NULL THEN NULL ELSE
         100.0 * ((rank() OVER w) + (count(*) OVER (PARTITION BY period, cases) - 1) / 2.0)
         / count(cases) OVER (PARTITION BY period) END AS cases_percentile
FROM monthly
WINDOW w AS (PARTITION BY period, (cases IS NULL) ORDER BY cases)
