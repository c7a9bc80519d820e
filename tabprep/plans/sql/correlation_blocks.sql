-- Correlation sub-matrices within column groups.
WITH half AS (
  SELECT 0 AS ia, 0 AS ib, 'watched' AS col_a, 'watched' AS col_b, CASE WHEN REGR_COUNT(watched, watched) >= 2 AND REGR_SXX(watched, watched) > 0 AND REGR_SYY(watched, watched) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 1 AS ib, 'watched' AS col_a, 'watched_open' AS col_b, CASE WHEN REGR_COUNT(watched_open, watched) >= 2 AND REGR_SXX(watched_open, watched) > 0 AND REGR_SYY(watched_open, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(watched_open, watched) / SQRT(REGR_SXX(watched_open, watched) * REGR_SYY(watched_open, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 2 AS ib, 'watched' AS col_a, 'watched_closed' AS col_b, CASE WHEN REGR_COUNT(watched_closed, watched) >= 2 AND REGR_SXX(watched_closed, watched) > 0 AND REGR_SYY(watched_closed, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(watched_closed, watched) / SQRT(REGR_SXX(watched_closed, watched) * REGR_SYY(watched_closed, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 3 AS ib, 'watched' AS col_a, 'suspected' AS col_b, CASE WHEN REGR_COUNT(suspected, watched) >= 2 AND REGR_SXX(suspected, watched) > 0 AND REGR_SYY(suspected, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected, watched) / SQRT(REGR_SXX(suspected, watched) * REGR_SYY(suspected, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 4 AS ib, 'watched' AS col_a, 'suspected_treated' AS col_b, CASE WHEN REGR_COUNT(suspected_treated, watched) >= 2 AND REGR_SXX(suspected_treated, watched) > 0 AND REGR_SYY(suspected_treated, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_treated, watched) / SQRT(REGR_SXX(suspected_treated, watched) * REGR_SYY(suspected_treated, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 5 AS ib, 'watched' AS col_a, 'suspected_discharged' AS col_b, CASE WHEN REGR_COUNT(suspected_discharged, watched) >= 2 AND REGR_SXX(suspected_discharged, watched) > 0 AND REGR_SYY(suspected_discharged, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_discharged, watched) / SQRT(REGR_SXX(suspected_discharged, watched) * REGR_SYY(suspected_discharged, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 6 AS ib, 'watched' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, watched) >= 2 AND REGR_SXX(cases, watched) > 0 AND REGR_SYY(cases, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(cases, watched) / SQRT(REGR_SXX(cases, watched) * REGR_SYY(cases, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 7 AS ib, 'watched' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, watched) >= 2 AND REGR_SXX(in_care, watched) > 0 AND REGR_SYY(in_care, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, watched) / SQRT(REGR_SXX(in_care, watched) * REGR_SYY(in_care, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 8 AS ib, 'watched' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, watched) >= 2 AND REGR_SXX(recovered, watched) > 0 AND REGR_SYY(recovered, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, watched) / SQRT(REGR_SXX(recovered, watched) * REGR_SYY(recovered, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 9 AS ib, 'watched' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, watched) >= 2 AND REGR_SXX(deaths, watched) > 0 AND REGR_SYY(deaths, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, watched) / SQRT(REGR_SXX(deaths, watched) * REGR_SYY(deaths, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 0 AS ia, 10 AS ib, 'watched' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, watched) >= 2 AND REGR_SXX(isolated, watched) > 0 AND REGR_SYY(isolated, watched) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, watched) / SQRT(REGR_SXX(isolated, watched) * REGR_SYY(isolated, watched)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 1 AS ib, 'watched_open' AS col_a, 'watched_open' AS col_b, CASE WHEN REGR_COUNT(watched_open, watched_open) >= 2 AND REGR_SXX(watched_open, watched_open) > 0 AND REGR_SYY(watched_open, watched_open) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 2 AS ib, 'watched_open' AS col_a, 'watched_closed' AS col_b, CASE WHEN REGR_COUNT(watched_closed, watched_open) >= 2 AND REGR_SXX(watched_closed, watched_open) > 0 AND REGR_SYY(watched_closed, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(watched_closed, watched_open) / SQRT(REGR_SXX(watched_closed, watched_open) * REGR_SYY(watched_closed, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 3 AS ib, 'watched_open' AS col_a, 'suspected' AS col_b, CASE WHEN REGR_COUNT(suspected, watched_open) >= 2 AND REGR_SXX(suspected, watched_open) > 0 AND REGR_SYY(suspected, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected, watched_open) / SQRT(REGR_SXX(suspected, watched_open) * REGR_SYY(suspected, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 4 AS ib, 'watched_open' AS col_a, 'suspected_treated' AS col_b, CASE WHEN REGR_COUNT(suspected_treated, watched_open) >= 2 AND REGR_SXX(suspected_treated, watched_open) > 0 AND REGR_SYY(suspected_treated, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_treated, watched_open) / SQRT(REGR_SXX(suspected_treated, watched_open) * REGR_SYY(suspected_treated, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 5 AS ib, 'watched_open' AS col_a, 'suspected_discharged' AS col_b, CASE WHEN REGR_COUNT(suspected_discharged, watched_open) >= 2 AND REGR_SXX(suspected_discharged, watched_open) > 0 AND REGR_SYY(suspected_discharged, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_discharged, watched_open) / SQRT(REGR_SXX(suspected_discharged, watched_open) * REGR_SYY(suspected_discharged, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 6 AS ib, 'watched_open' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, watched_open) >= 2 AND REGR_SXX(cases, watched_open) > 0 AND REGR_SYY(cases, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(cases, watched_open) / SQRT(REGR_SXX(cases, watched_open) * REGR_SYY(cases, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 7 AS ib, 'watched_open' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, watched_open) >= 2 AND REGR_SXX(in_care, watched_open) > 0 AND REGR_SYY(in_care, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, watched_open) / SQRT(REGR_SXX(in_care, watched_open) * REGR_SYY(in_care, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 8 AS ib, 'watched_open' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, watched_open) >= 2 AND REGR_SXX(recovered, watched_open) > 0 AND REGR_SYY(recovered, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, watched_open) / SQRT(REGR_SXX(recovered, watched_open) * REGR_SYY(recovered, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 9 AS ib, 'watched_open' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, watched_open) >= 2 AND REGR_SXX(deaths, watched_open) > 0 AND REGR_SYY(deaths, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, watched_open) / SQRT(REGR_SXX(deaths, watched_open) * REGR_SYY(deaths, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 1 AS ia, 10 AS ib, 'watched_open' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, watched_open) >= 2 AND REGR_SXX(isolated, watched_open) > 0 AND REGR_SYY(isolated, watched_open) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, watched_open) / SQRT(REGR_SXX(isolated, watched_open) * REGR_SYY(isolated, watched_open)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 2 AS ib, 'watched_closed' AS col_a, 'watched_closed' AS col_b, CASE WHEN REGR_COUNT(watched_closed, watched_closed) >= 2 AND REGR_SXX(watched_closed, watched_closed) > 0 AND REGR_SYY(watched_closed, watched_closed) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 3 AS ib, 'watched_closed' AS col_a, 'suspected' AS col_b, CASE WHEN REGR_COUNT(suspected, watched_closed) >= 2 AND REGR_SXX(suspected, watched_closed) > 0 AND REGR_SYY(suspected, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected, watched_closed) / SQRT(REGR_SXX(suspected, watched_closed) * REGR_SYY(suspected, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 4 AS ib, 'watched_closed' AS col_a, 'suspected_treated' AS col_b, CASE WHEN REGR_COUNT(suspected_treated, watched_closed) >= 2 AND REGR_SXX(suspected_treated, watched_closed) > 0 AND REGR_SYY(suspected_treated, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_treated, watched_closed) / SQRT(REGR_SXX(suspected_treated, watched_closed) * REGR_SYY(suspected_treated, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 5 AS ib, 'watched_closed' AS col_a, 'suspected_discharged' AS col_b, CASE WHEN REGR_COUNT(suspected_discharged, watched_closed) >= 2 AND REGR_SXX(suspected_discharged, watched_closed) > 0 AND REGR_SYY(suspected_discharged, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_discharged, watched_closed) / SQRT(REGR_SXX(suspected_discharged, watched_closed) * REGR_SYY(suspected_discharged, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 6 AS ib, 'watched_closed' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, watched_closed) >= 2 AND REGR_SXX(cases, watched_closed) > 0 AND REGR_SYY(cases, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(cases, watched_closed) / SQRT(REGR_SXX(cases, watched_closed) * REGR_SYY(cases, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 7 AS ib, 'watched_closed' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, watched_closed) >= 2 AND REGR_SXX(in_care, watched_closed) > 0 AND REGR_SYY(in_care, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, watched_closed) / SQRT(REGR_SXX(in_care, watched_closed) * REGR_SYY(in_care, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 8 AS ib, 'watched_closed' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, watched_closed) >= 2 AND REGR_SXX(recovered, watched_closed) > 0 AND REGR_SYY(recovered, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, watched_closed) / SQRT(REGR_SXX(recovered, watched_closed) * REGR_SYY(recovered, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 9 AS ib, 'watched_closed' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, watched_closed) >= 2 AND REGR_SXX(deaths, watched_closed) > 0 AND REGR_SYY(deaths, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, watched_closed) / SQRT(REGR_SXX(deaths, watched_closed) * REGR_SYY(deaths, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 2 AS ia, 10 AS ib, 'watched_closed' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, watched_closed) >= 2 AND REGR_SXX(isolated, watched_closed) > 0 AND REGR_SYY(isolated, watched_closed) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, watched_closed) / SQRT(REGR_SXX(isolated, watched_closed) * REGR_SYY(isolated, watched_closed)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 3 AS ib, 'suspected' AS col_a, 'suspected' AS col_b, CASE WHEN REGR_COUNT(suspected, suspected) >= 2 AND REGR_SXX(suspected, suspected) > 0 AND REGR_SYY(suspected, suspected) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 4 AS ib, 'suspected' AS col_a, 'suspected_treated' AS col_b, CASE WHEN REGR_COUNT(suspected_treated, suspected) >= 2 AND REGR_SXX(suspected_treated, suspected) > 0 AND REGR_SYY(suspected_treated, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_treated, suspected) / SQRT(REGR_SXX(suspected_treated, suspected) * REGR_SYY(suspected_treated, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 5 AS ib, 'suspected' AS col_a, 'suspected_discharged' AS col_b, CASE WHEN REGR_COUNT(suspected_discharged, suspected) >= 2 AND REGR_SXX(suspected_discharged, suspected) > 0 AND REGR_SYY(suspected_discharged, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_discharged, suspected) / SQRT(REGR_SXX(suspected_discharged, suspected) * REGR_SYY(suspected_discharged, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 6 AS ib, 'suspected' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, suspected) >= 2 AND REGR_SXX(cases, suspected) > 0 AND REGR_SYY(cases, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(cases, suspected) / SQRT(REGR_SXX(cases, suspected) * REGR_SYY(cases, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 7 AS ib, 'suspected' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, suspected) >= 2 AND REGR_SXX(in_care, suspected) > 0 AND REGR_SYY(in_care, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, suspected) / SQRT(REGR_SXX(in_care, suspected) * REGR_SYY(in_care, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 8 AS ib, 'suspected' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, suspected) >= 2 AND REGR_SXX(recovered, suspected) > 0 AND REGR_SYY(recovered, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, suspected) / SQRT(REGR_SXX(recovered, suspected) * REGR_SYY(recovered, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 9 AS ib, 'suspected' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, suspected) >= 2 AND REGR_SXX(deaths, suspected) > 0 AND REGR_SYY(deaths, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, suspected) / SQRT(REGR_SXX(deaths, suspected) * REGR_SYY(deaths, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 3 AS ia, 10 AS ib, 'suspected' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, suspected) >= 2 AND REGR_SXX(isolated, suspected) > 0 AND REGR_SYY(isolated, suspected) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, suspected) / SQRT(REGR_SXX(isolated, suspected) * REGR_SYY(isolated, suspected)))) END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 4 AS ib, 'suspected_treated' AS col_a, 'suspected_treated' AS col_b, CASE WHEN REGR_COUNT(suspected_treated, suspected_treated) >= 2 AND REGR_SXX(suspected_treated, suspected_treated) > 0 AND REGR_SYY(suspected_treated, suspected_treated) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 5 AS ib, 'suspected_treated' AS col_a, 'suspected_discharged' AS col_b, CASE WHEN REGR_COUNT(suspected_discharged, suspected_treated) >= 2 AND REGR_SXX(suspected_discharged, suspected_treated) > 0 AND REGR_SYY(suspected_discharged, suspected_treated) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(suspected_discharged, suspected_treated) / SQRT(REGR_SXX(suspected_discharged, suspected_treated) * REGR_SYY(suspected_discharged, suspected_treated)))) END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 6 AS ib, 'suspected_treated' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, suspected_treated) >= 2 AND REGR_SXX(cases, suspected_treated) > 0 AND REGR_SYY(cases, suspected_treated) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(cases, suspected_treated) / SQRT(REGR_SXX(cases, suspected_treated) * REGR_SYY(cases, suspected_treated)))) END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 7 AS ib, 'suspected_treated' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, suspected_treated) >= 2 AND REGR_SXX(in_care, suspected_treated) > 0 AND REGR_SYY(in_care, suspected_treated) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, suspected_treated) / SQRT(REGR_SXX(in_care, suspected_treated) * REGR_SYY(in_care, suspected_treated)))) END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 8 AS ib, 'suspected_treated' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, suspected_treated) >= 2 AND REGR_SXX(recovered, suspected_treated) > 0 AND REGR_SYY(recovered, suspected_treated) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, suspected_treated) / SQRT(REGR_SXX(recovered, suspected_treated) * REGR_SYY(recovered, suspected_treated)))) END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 9 AS ib, 'suspected_treated' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, suspected_treated) >= 2 AND REGR_SXX(deaths, suspected_treated) > 0 AND REGR_SYY(deaths, suspected_treated) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, suspected_treated) / SQRT(REGR_SXX(deaths, suspected_treated) * REGR_SYY(deaths, suspected_treated)))) END AS r FROM village_reports
  UNION ALL
  SELECT 4 AS ia, 10 AS ib, 'suspected_treated' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, suspected_treated) >= 2 AND REGR_SXX(isolated, suspected_treated) > 0 AND REGR_SYY(isolated, suspected_treated) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, suspected_treated) / SQRT(REGR_SXX(isolated, suspected_treated) * REGR_SYY(isolated, suspected_treated)))) END AS r FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 5 AS ib, 'suspected_discharged' AS col_a, 'suspected_discharged' AS col_b, CASE WHEN REGR_COUNT(suspected_discharged, suspected_discharged) >= 2 AND REGR_SXX(suspected_discharged, suspected_discharged) > 0 AND REGR_SYY(suspected_discharged, suspected_discharged) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 6 AS ib, 'suspected_discharged' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, suspected_discharged) >= 2 AND REGR_SXX(cases, suspected_discharged) > 0 AND REGR_SYY(cases, suspected_discharged) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(cases, suspected_discharged) / SQRT(REGR_SXX(cases, suspected_discharged) * REGR_SYY(cases, suspected_discharged)))) END AS r FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 7 AS ib, 'suspected_discharged' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, suspected_discharged) >= 2 AND REGR_SXX(in_care, suspected_discharged) > 0 AND REGR_SYY(in_care, suspected_discharged) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, suspected_discharged) / SQRT(REGR_SXX(in_care, suspected_discharged) * REGR_SYY(in_care, suspected_discharged)))) END AS r FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 8 AS ib, 'suspected_discharged' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, suspected_discharged) >= 2 AND REGR_SXX(recovered, suspected_discharged) > 0 AND REGR_SYY(recovered, suspected_discharged) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, suspected_discharged) / SQRT(REGR_SXX(recovered, suspected_discharged) * REGR_SYY(recovered, suspected_discharged)))) END AS r FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 9 AS ib, 'suspected_discharged' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, suspected_discharged) >= 2 AND REGR_SXX(deaths, suspected_discharged) > 0 AND REGR_SYY(deaths, suspected_discharged) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, suspected_discharged) / SQRT(REGR_SXX(deaths, suspected_discharged) * REGR_SYY(deaths, suspected_discharged)))) END AS r FROM village_reports
  UNION ALL
  SELECT 5 AS ia, 10 AS ib, 'suspected_discharged' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, suspected_discharged) >= 2 AND REGR_SXX(isolated, suspected_discharged) > 0 AND REGR_SYY(isolated, suspected_discharged) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, suspected_discharged) / SQRT(REGR_SXX(isolated, suspected_discharged) * REGR_SYY(isolated, suspected_discharged)))) END AS r FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 6 AS ib, 'cases' AS col_a, 'cases' AS col_b, CASE WHEN REGR_COUNT(cases, cases) >= 2 AND REGR_SXX(cases, cases) > 0 AND REGR_SYY(cases, cases) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 7 AS ib, 'cases' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, cases) >= 2 AND REGR_SXX(in_care, cases) > 0 AND REGR_SYY(in_care, cases) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(in_care, cases) / SQRT(REGR_SXX(in_care, cases) * REGR_SYY(in_care, cases)))) END AS r FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 8 AS ib, 'cases' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, cases) >= 2 AND REGR_SXX(recovered, cases) > 0 AND REGR_SYY(recovered, cases) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, cases) / SQRT(REGR_SXX(recovered, cases) * REGR_SYY(recovered, cases)))) END AS r FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 9 AS ib, 'cases' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, cases) >= 2 AND REGR_SXX(deaths, cases) > 0 AND REGR_SYY(deaths, cases) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, cases) / SQRT(REGR_SXX(deaths, cases) * REGR_SYY(deaths, cases)))) END AS r FROM village_reports
  UNION ALL
  SELECT 6 AS ia, 10 AS ib, 'cases' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, cases) >= 2 AND REGR_SXX(isolated, cases) > 0 AND REGR_SYY(isolated, cases) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, cases) / SQRT(REGR_SXX(isolated, cases) * REGR_SYY(isolated, cases)))) END AS r FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 7 AS ib, 'in_care' AS col_a, 'in_care' AS col_b, CASE WHEN REGR_COUNT(in_care, in_care) >= 2 AND REGR_SXX(in_care, in_care) > 0 AND REGR_SYY(in_care, in_care) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 8 AS ib, 'in_care' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, in_care) >= 2 AND REGR_SXX(recovered, in_care) > 0 AND REGR_SYY(recovered, in_care) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(recovered, in_care) / SQRT(REGR_SXX(recovered, in_care) * REGR_SYY(recovered, in_care)))) END AS r FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 9 AS ib, 'in_care' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, in_care) >= 2 AND REGR_SXX(deaths, in_care) > 0 AND REGR_SYY(deaths, in_care) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, in_care) / SQRT(REGR_SXX(deaths, in_care) * REGR_SYY(deaths, in_care)))) END AS r FROM village_reports
  UNION ALL
  SELECT 7 AS ia, 10 AS ib, 'in_care' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, in_care) >= 2 AND REGR_SXX(isolated, in_care) > 0 AND REGR_SYY(isolated, in_care) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, in_care) / SQRT(REGR_SXX(isolated, in_care) * REGR_SYY(isolated, in_care)))) END AS r FROM village_reports
  UNION ALL
  SELECT 8 AS ia, 8 AS ib, 'recovered' AS col_a, 'recovered' AS col_b, CASE WHEN REGR_COUNT(recovered, recovered) >= 2 AND REGR_SXX(recovered, recovered) > 0 AND REGR_SYY(recovered, recovered) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 8 AS ia, 9 AS ib, 'recovered' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, recovered) >= 2 AND REGR_SXX(deaths, recovered) > 0 AND REGR_SYY(deaths, recovered) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(deaths, recovered) / SQRT(REGR_SXX(deaths, recovered) * REGR_SYY(deaths, recovered)))) END AS r FROM village_reports
  UNION ALL
  SELECT 8 AS ia, 10 AS ib, 'recovered' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, recovered) >= 2 AND REGR_SXX(isolated, recovered) > 0 AND REGR_SYY(isolated, recovered) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, recovered) / SQRT(REGR_SXX(isolated, recovered) * REGR_SYY(isolated, recovered)))) END AS r FROM village_reports
  UNION ALL
  SELECT 9 AS ia, 9 AS ib, 'deaths' AS col_a, 'deaths' AS col_b, CASE WHEN REGR_COUNT(deaths, deaths) >= 2 AND REGR_SXX(deaths, deaths) > 0 AND REGR_SYY(deaths, deaths) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports
  UNION ALL
  SELECT 9 AS ia, 10 AS ib, 'deaths' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, deaths) >= 2 AND REGR_SXX(isolated, deaths) > 0 AND REGR_SYY(isolated, deaths) > 0 THEN GREATEST(-1.0::DOUBLE, LEAST(1.0::DOUBLE, REGR_SXY(isolated, deaths) / SQRT(REGR_SXX(isolated, deaths) * REGR_SYY(isolated, deaths)))) END AS r FROM village_reports
  UNION ALL
  SELECT 10 AS ia, 10 AS ib, 'isolated' AS col_a, 'isolated' AS col_b, CASE WHEN REGR_COUNT(isolated, isolated) >= 2 AND REGR_SXX(isolated, isolated) > 0 AND REGR_SYY(isolated, isolated) > 0 THEN 1.0::DOUBLE END AS r FROM village_reports),
corr AS (SELECT ia, ib, col_a, col_b, r FROM half
         UNION ALL SELECT ib, ia, col_b, col_a, r FROM half WHERE ia <> ib),
members AS (SELECT 'monitoring' AS group_name, 'watched' AS col UNION ALL SELECT 'monitoring' AS group_name, 'watched_open' AS col UNION ALL SELECT 'monitoring' AS group_name, 'watched_closed' AS col UNION ALL SELECT 'suspected' AS group_name, 'suspected' AS col UNION ALL SELECT 'suspected' AS group_name, 'suspected_treated' AS col UNION ALL SELECT 'suspected' AS group_name, 'suspected_discharged' AS col UNION ALL SELECT 'confirmed' AS group_name, 'cases' AS col UNION ALL SELECT 'confirmed' AS group_name, 'in_care' AS col UNION ALL SELECT 'confirmed' AS group_name, 'recovered' AS col UNION ALL SELECT 'confirmed' AS group_name, 'deaths' AS col UNION ALL SELECT 'confirmed' AS group_name, 'isolated' AS col)
SELECT a.group_name, c.col_a, c.col_b, c.r
FROM corr c JOIN members a ON c.col_a = a.col JOIN members b ON c.col_b = b.col AND a.group_name = b.group_name
