-- Rows breaking each count rule.
SELECT rule, violations, violations = 0 AS passed FROM (
SELECT 'negative_watched' AS rule, COUNT(*) FILTER (WHERE watched < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_watched_open' AS rule, COUNT(*) FILTER (WHERE watched_open < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_watched_closed' AS rule, COUNT(*) FILTER (WHERE watched_closed < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_suspected' AS rule, COUNT(*) FILTER (WHERE suspected < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_suspected_treated' AS rule, COUNT(*) FILTER (WHERE suspected_treated < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_suspected_discharged' AS rule, COUNT(*) FILTER (WHERE suspected_discharged < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_cases' AS rule, COUNT(*) FILTER (WHERE cases < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_in_care' AS rule, COUNT(*) FILTER (WHERE in_care < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_recovered' AS rule, COUNT(*) FILTER (WHERE recovered < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_deaths' AS rule, COUNT(*) FILTER (WHERE deaths < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'negative_isolated' AS rule, COUNT(*) FILTER (WHERE isolated < 0)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'watched_sum' AS rule, COUNT(*) FILTER (WHERE watched IS NULL OR watched_open IS NULL OR watched_closed IS NULL OR watched <> watched_open + watched_closed)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'suspected_sum' AS rule, COUNT(*) FILTER (WHERE suspected IS NULL OR suspected_treated IS NULL OR suspected_discharged IS NULL OR suspected <> suspected_treated + suspected_discharged)::BIGINT AS violations FROM village_reports
UNION ALL
SELECT 'cases_parts' AS rule, COUNT(*) FILTER (WHERE cases < COALESCE(in_care, 0) + COALESCE(recovered, 0) + COALESCE(deaths, 0) + COALESCE(isolated, 0))::BIGINT AS violations FROM village_reports
)
