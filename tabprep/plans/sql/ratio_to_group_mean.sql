-- Cases relative to the district mean.
SELECT v.report_id, v.district, v.cases,
       COALESCE(v.cases / NULLIF(g.m, 0), 0.0)::DOUBLE AS cases_vs_district_mean
FROM village_reports v LEFT JOIN (SELECT district, AVG(cases)::DOUBLE AS m FROM village_reports GROUP BY district) g ON v.district = g.district
