-- Count columns ranked by sample variance.
SELECT column_name, variance,
       CAST(ROW_NUMBER() OVER (ORDER BY variance DESC NULLS LAST, column_name) AS INTEGER) AS variance_rank
FROM (SELECT 'watched' AS column_name, VAR_SAMP(watched)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'watched_open' AS column_name, VAR_SAMP(watched_open)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'watched_closed' AS column_name, VAR_SAMP(watched_closed)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'suspected' AS column_name, VAR_SAMP(suspected)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'suspected_treated' AS column_name, VAR_SAMP(suspected_treated)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'suspected_discharged' AS column_name, VAR_SAMP(suspected_discharged)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'cases' AS column_name, VAR_SAMP(cases)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'in_care' AS column_name, VAR_SAMP(in_care)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'recovered' AS column_name, VAR_SAMP(recovered)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'deaths' AS column_name, VAR_SAMP(deaths)::DOUBLE AS variance FROM village_reports UNION ALL SELECT 'isolated' AS column_name, VAR_SAMP(isolated)::DOUBLE AS variance FROM village_reports)
