-- Sample covariance between every ordered pair of count columns.
WITH half AS (
  SELECT 0 AS ia, 0 AS ib, 'watched' AS col_a, 'watched' AS col_b, COVAR_SAMP(watched, watched)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 1 AS ib, 'watched' AS col_a, 'watched_open' AS col_b, COVAR_SAMP(watched, watched_open)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 2 AS ib, 'watched' AS col_a, 'watched_closed' AS col_b, COVAR_SAMP(watched, watched_closed)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 3 AS ib, 'watched' AS col_a, 'suspected' AS col_b, COVAR_SAMP(watched, suspected)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 4 AS ib, 'watched' AS col_a, 'suspected_treated' AS col_b, COVAR_SAMP(watched, suspected_treated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 5 AS ib, 'watched' AS col_a, 'suspected_discharged' AS col_b, COVAR_SAMP(watched, suspected_discharged)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 6 AS ib, 'watched' AS col_a, 'cases' AS col_b, COVAR_SAMP(watched, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 7 AS ib, 'watched' AS col_a, 'in_care' AS col_b, COVAR_SAMP(watched, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 8 AS ib, 'watched' AS col_a, 'recovered' AS col_b, COVAR_SAMP(watched, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 9 AS ib, 'watched' AS col_a, 'deaths' AS col_b, COVAR_SAMP(watched, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 10 AS ib, 'watched' AS col_a, 'isolated' AS col_b, COVAR_SAMP(watched, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 1 AS ib, 'watched_open' AS col_a, 'watched_open' AS col_b, COVAR_SAMP(watched_open, watched_open)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 2 AS ib, 'watched_open' AS col_a, 'watched_closed' AS col_b, COVAR_SAMP(watched_open, watched_closed)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 3 AS ib, 'watched_open' AS col_a, 'suspected' AS col_b, COVAR_SAMP(watched_open, suspected)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 4 AS ib, 'watched_open' AS col_a, 'suspected_treated' AS col_b, COVAR_SAMP(watched_open, suspected_treated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 5 AS ib, 'watched_open' AS col_a, 'suspected_discharged' AS col_b, COVAR_SAMP(watched_open, suspected_discharged)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 6 AS ib, 'watched_open' AS col_a, 'cases' AS col_b, COVAR_SAMP(watched_open, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 7 AS ib, 'watched_open' AS col_a, 'in_care' AS col_b, COVAR_SAMP(watched_open, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 8 AS ib, 'watched_open' AS col_a, 'recovered' AS col_b, COVAR_SAMP(watched_open, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 9 AS ib, 'watched_open' AS col_a, 'deaths' AS col_b, COVAR_SAMP(watched_open, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 10 AS ib, 'watched_open' AS col_a, 'isolated' AS col_b, COVAR_SAMP(watched_open, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 2 AS ib, 'watched_closed' AS col_a, 'watched_closed' AS col_b, COVAR_SAMP(watched_closed, watched_closed)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 3 AS ib, 'watched_closed' AS col_a, 'suspected' AS col_b, COVAR_SAMP(watched_closed, suspected)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 4 AS ib, 'watched_closed' AS col_a, 'suspected_treated' AS col_b, COVAR_SAMP(watched_closed, suspected_treated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 5 AS ib, 'watched_closed' AS col_a, 'suspected_discharged' AS col_b, COVAR_SAMP(watched_closed, suspected_discharged)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 6 AS ib, 'watched_closed' AS col_a, 'cases' AS col_b, COVAR_SAMP(watched_closed, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 7 AS ib, 'watched_closed' AS col_a, 'in_care' AS col_b, COVAR_SAMP(watched_closed, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 8 AS ib, 'watched_closed' AS col_a, 'recovered' AS col_b, COVAR_SAMP(watched_closed, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 9 AS ib, 'watched_closed' AS col_a, 'deaths' AS col_b, COVAR_SAMP(watched_closed, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 10 AS ib, 'watched_closed' AS col_a, 'isolated' AS col_b, COVAR_SAMP(watched_closed, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 3 AS ib, 'suspected' AS col_a, 'suspected' AS col_b, COVAR_SAMP(suspected, suspected)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 4 AS ib, 'suspected' AS col_a, 'suspected_treated' AS col_b, COVAR_SAMP(suspected, suspected_treated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 5 AS ib, 'suspected' AS col_a, 'suspected_discharged' AS col_b, COVAR_SAMP(suspected, suspected_discharged)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 6 AS ib, 'suspected' AS col_a, 'cases' AS col_b, COVAR_SAMP(suspected, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 7 AS ib, 'suspected' AS col_a, 'in_care' AS col_b, COVAR_SAMP(suspected, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 8 AS ib, 'suspected' AS col_a, 'recovered' AS col_b, COVAR_SAMP(suspected, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 9 AS ib, 'suspected' AS col_a, 'deaths' AS col_b, COVAR_SAMP(suspected, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 10 AS ib, 'suspected' AS col_a, 'isolated' AS col_b, COVAR_SAMP(suspected, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 4 AS ib, 'suspected_treated' AS col_a, 'suspected_treated' AS col_b, COVAR_SAMP(suspected_treated, suspected_treated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 5 AS ib, 'suspected_treated' AS col_a, 'suspected_discharged' AS col_b, COVAR_SAMP(suspected_treated, suspected_discharged)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 6 AS ib, 'suspected_treated' AS col_a, 'cases' AS col_b, COVAR_SAMP(suspected_treated, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 7 AS ib, 'suspected_treated' AS col_a, 'in_care' AS col_b, COVAR_SAMP(suspected_treated, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 8 AS ib, 'suspected_treated' AS col_a, 'recovered' AS col_b, COVAR_SAMP(suspected_treated, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 9 AS ib, 'suspected_treated' AS col_a, 'deaths' AS col_b, COVAR_SAMP(suspected_treated, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 10 AS ib, 'suspected_treated' AS col_a, 'isolated' AS col_b, COVAR_SAMP(suspected_treated, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 5 AS ib, 'suspected_discharged' AS col_a, 'suspected_discharged' AS col_b, COVAR_SAMP(suspected_discharged, suspected_discharged)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 6 AS ib, 'suspected_discharged' AS col_a, 'cases' AS col_b, COVAR_SAMP(suspected_discharged, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 7 AS ib, 'suspected_discharged' AS col_a, 'in_care' AS col_b, COVAR_SAMP(suspected_discharged, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 8 AS ib, 'suspected_discharged' AS col_a, 'recovered' AS col_b, COVAR_SAMP(suspected_discharged, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 9 AS ib, 'suspected_discharged' AS col_a, 'deaths' AS col_b, COVAR_SAMP(suspected_discharged, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 10 AS ib, 'suspected_discharged' AS col_a, 'isolated' AS col_b, COVAR_SAMP(suspected_discharged, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 6 AS ib, 'cases' AS col_a, 'cases' AS col_b, COVAR_SAMP(cases, cases)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 7 AS ib, 'cases' AS col_a, 'in_care' AS col_b, COVAR_SAMP(cases, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 8 AS ib, 'cases' AS col_a, 'recovered' AS col_b, COVAR_SAMP(cases, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 9 AS ib, 'cases' AS col_a, 'deaths' AS col_b, COVAR_SAMP(cases, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 10 AS ib, 'cases' AS col_a, 'isolated' AS col_b, COVAR_SAMP(cases, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 7 AS ib, 'in_care' AS col_a, 'in_care' AS col_b, COVAR_SAMP(in_care, in_care)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 8 AS ib, 'in_care' AS col_a, 'recovered' AS col_b, COVAR_SAMP(in_care, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 9 AS ib, 'in_care' AS col_a, 'deaths' AS col_b, COVAR_SAMP(in_care, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 10 AS ib, 'in_care' AS col_a, 'isolated' AS col_b, COVAR_SAMP(in_care, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 8 AS ia, 8 AS ib, 'recovered' AS col_a, 'recovered' AS col_b, COVAR_SAMP(recovered, recovered)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 8 AS ia, 9 AS ib, 'recovered' AS col_a, 'deaths' AS col_b, COVAR_SAMP(recovered, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 8 AS ia, 10 AS ib, 'recovered' AS col_a, 'isolated' AS col_b, COVAR_SAMP(recovered, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 9 AS ia, 9 AS ib, 'deaths' AS col_a, 'deaths' AS col_b, COVAR_SAMP(deaths, deaths)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 9 AS ia, 10 AS ib, 'deaths' AS col_a, 'isolated' AS col_b, COVAR_SAMP(deaths, isolated)::DOUBLE AS cov FROM village_reports
  UNION ALL
  SELECT 10 AS ia, 10 AS ib, 'isolated' AS col_a, 'isolated' AS col_b, COVAR_SAMP(isolated, isolated)::DOUBLE AS cov FROM village_reports),
cov AS (SELECT ia, ib, col_a, col_b, cov FROM half UNION ALL SELECT ib, ia, col_b, col_a, cov FROM half WHERE ia <> ib)
SELECT col_a, col_b, cov FROM cov
