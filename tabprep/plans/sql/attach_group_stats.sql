-- District statistics attached to every row.
SELECT v.*, g.* EXCLUDE (district)
FROM village_reports v LEFT JOIN (SELECT district, AVG(cases)::DOUBLE AS district_cases_mean, STDDEV_SAMP(cases)::DOUBLE AS district_cases_std,
       MIN(cases)::BIGINT AS district_cases_min, MAX(cases)::BIGINT AS district_cases_max,
       COALESCE(SUM(cases), 0)::BIGINT AS district_cases_sum
FROM village_reports WHERE district IS NOT NULL GROUP BY district) g ON v.district = g.district
