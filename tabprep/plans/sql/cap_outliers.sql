-- Measures clamped to their IQR fences.
SELECT v.report_id,
       v.period,
       v.report_date,
       v.unit_id,
       v.province,
       v.city,
       v.district,
       v.unit_name,
       v.watched,
       v.watched_open,
       v.watched_closed,
       v.suspected,
       v.suspected_treated,
       v.suspected_discharged,
       CASE WHEN v.cases < f_cases.lo THEN f_cases.lo WHEN v.cases > f_cases.hi THEN f_cases.hi ELSE v.cases::DOUBLE END AS cases,
       v.in_care,
       CASE WHEN v.recovered < f_recovered.lo THEN f_recovered.lo WHEN v.recovered > f_recovered.hi THEN f_recovered.hi ELSE v.recovered::DOUBLE END AS recovered,
       CASE WHEN v.deaths < f_deaths.lo THEN f_deaths.lo WHEN v.deaths > f_deaths.hi THEN f_deaths.hi ELSE v.deaths::DOUBLE END AS deaths,
       v.isolated,
       v.notes,
       v.source_file,
       v.loaded_at
FROM village_reports v, (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(cases, 0.25)::DOUBLE AS q1, QUANTILE_CONT(cases, 0.75)::DOUBLE AS q3 FROM village_reports)) f_cases, (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(recovered, 0.25)::DOUBLE AS q1, QUANTILE_CONT(recovered, 0.75)::DOUBLE AS q3 FROM village_reports)) f_recovered, (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(deaths, 0.25)::DOUBLE AS q1, QUANTILE_CONT(deaths, 0.75)::DOUBLE AS q3 FROM village_reports)) f_deaths
