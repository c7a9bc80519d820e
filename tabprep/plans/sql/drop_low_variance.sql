-- Population variance per numeric column and the keep decision.
SELECT column_name, variance, COALESCE(variance > 0.01, FALSE) AS kept FROM (
SELECT 'report_id' AS column_name, VAR_POP(report_id)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'period' AS column_name, VAR_POP(period)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'watched' AS column_name, VAR_POP(watched)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'watched_open' AS column_name, VAR_POP(watched_open)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'watched_closed' AS column_name, VAR_POP(watched_closed)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'suspected' AS column_name, VAR_POP(suspected)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'suspected_treated' AS column_name, VAR_POP(suspected_treated)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'suspected_discharged' AS column_name, VAR_POP(suspected_discharged)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'cases' AS column_name, VAR_POP(cases)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'in_care' AS column_name, VAR_POP(in_care)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'recovered' AS column_name, VAR_POP(recovered)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'deaths' AS column_name, VAR_POP(deaths)::DOUBLE AS variance FROM village_reports
UNION ALL
SELECT 'isolated' AS column_name, VAR_POP(isolated)::DOUBLE AS variance FROM village_reports
)
