-- Monthly totals of current reports per area, placed by the gazetteer where it knows the unit.
WITH cur AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM village_reports
  QUALIFY row_number() OVER (PARTITION BY upper(trim(unit_id)), upper(trim(district)), report_date
                             ORDER BY loaded_at DESC, report_id DESC) = 1),
placed AS (
  SELECT c.period, c.cases, c.recovered, c.deaths,
         upper(trim(CASE WHEN v.unit_id IS NULL THEN c.province ELSE p.province END)) AS province,
         upper(trim(CASE WHEN v.unit_id IS NULL THEN c.city ELSE v.city END)) AS city,
         upper(trim(CASE WHEN v.unit_id IS NULL THEN c.district ELSE v.district END)) AS district
  FROM cur c LEFT JOIN villages v ON c.unit_key = v.unit_id
  LEFT JOIN provinces p ON v.province_code = p.province_code),
levels AS (
  SELECT 'all' AS level, period, NULL AS province, NULL AS city, NULL AS district,
         cases, recovered, deaths FROM placed
  UNION ALL SELECT 'province', period, province, NULL, NULL, cases, recovered, deaths FROM placed
  UNION ALL SELECT 'city', period, province, city, NULL, cases, recovered, deaths FROM placed
  UNION ALL SELECT 'district', period, province, city, district, cases, recovered, deaths FROM placed)
SELECT period, level, province, city, district, count(*) AS reports,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(deaths) AS BIGINT) AS deaths
FROM levels GROUP BY ALL
