-- Average-rank percentile of each measure.
SELECT report_id,
       CASE WHEN cases IS NULL THEN NULL ELSE 100.0::DOUBLE * (RANK() OVER (ORDER BY cases ASC NULLS LAST) + (COUNT(*) OVER (PARTITION BY cases) - 1) / 2.0::DOUBLE) / COUNT(cases) OVER () END AS cases_percentile,
       CASE WHEN recovered IS NULL THEN NULL ELSE 100.0::DOUBLE * (RANK() OVER (ORDER BY recovered ASC NULLS LAST) + (COUNT(*) OVER (PARTITION BY recovered) - 1) / 2.0::DOUBLE) / COUNT(recovered) OVER () END AS recovered_percentile,
       CASE WHEN deaths IS NULL THEN NULL ELSE 100.0::DOUBLE * (RANK() OVER (ORDER BY deaths ASC NULLS LAST) + (COUNT(*) OVER (PARTITION BY deaths) - 1) / 2.0::DOUBLE) / COUNT(deaths) OVER () END AS deaths_percentile
FROM village_reports
