-- Monthly recap per (period, unit_key, district_key) of current report versions.
WITH keyed AS (
  SELECT upper(trim(unit_id)) AS unit_key, upper(trim(district)) AS district_key, *
  FROM village_reports),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_key, district_key, report_date
                                 ORDER BY loaded_at DESC, report_id DESC) AS rn
    FROM keyed) WHERE rn = 1),
named AS (
  SELECT *, row_number() OVER (PARTITION BY period, unit_key, district_key
                               ORDER BY report_date DESC, loaded_at DESC, report_id DESC) AS nr
  FROM cur)
SELECT period, unit_key, district_key,
       max(province) FILTER (WHERE nr = 1) AS province,
       max(city) FILTER (WHERE nr = 1) AS city,
       max(unit_name) FILTER (WHERE nr = 1) AS unit_name,
       count(*) AS report_days,
       CAST(sum(watched) AS BIGINT) AS watched, CAST(sum(watched_open) AS BIGINT) AS watched_open,
       CAST(sum(watched_closed) AS BIGINT) AS watched_closed,
       CAST(sum(suspected) AS BIGINT) AS suspected,
       CAST(sum(suspected_treated) AS BIGINT) AS suspected_treated,
       CAST(sum(suspected_discharged) AS BIGINT) AS suspected_discharged,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(in_care) AS BIGINT) AS in_care,
       CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(isolated) AS BIGINT) AS isolated
FROM named
GROUP BY period, unit_key, district_key
