-- Summary statistics of each count column.
SELECT 'watched' AS column_name, COUNT(watched)::BIGINT AS n, AVG(watched)::DOUBLE AS mean,
       STDDEV_SAMP(watched)::DOUBLE AS std, MIN(watched)::DOUBLE AS min,
       QUANTILE_CONT(watched, 0.25)::DOUBLE AS q25, QUANTILE_CONT(watched, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(watched, 0.75)::DOUBLE AS q75, MAX(watched)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'watched_open' AS column_name, COUNT(watched_open)::BIGINT AS n, AVG(watched_open)::DOUBLE AS mean,
       STDDEV_SAMP(watched_open)::DOUBLE AS std, MIN(watched_open)::DOUBLE AS min,
       QUANTILE_CONT(watched_open, 0.25)::DOUBLE AS q25, QUANTILE_CONT(watched_open, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(watched_open, 0.75)::DOUBLE AS q75, MAX(watched_open)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'watched_closed' AS column_name, COUNT(watched_closed)::BIGINT AS n, AVG(watched_closed)::DOUBLE AS mean,
       STDDEV_SAMP(watched_closed)::DOUBLE AS std, MIN(watched_closed)::DOUBLE AS min,
       QUANTILE_CONT(watched_closed, 0.25)::DOUBLE AS q25, QUANTILE_CONT(watched_closed, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(watched_closed, 0.75)::DOUBLE AS q75, MAX(watched_closed)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'suspected' AS column_name, COUNT(suspected)::BIGINT AS n, AVG(suspected)::DOUBLE AS mean,
       STDDEV_SAMP(suspected)::DOUBLE AS std, MIN(suspected)::DOUBLE AS min,
       QUANTILE_CONT(suspected, 0.25)::DOUBLE AS q25, QUANTILE_CONT(suspected, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(suspected, 0.75)::DOUBLE AS q75, MAX(suspected)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'suspected_treated' AS column_name, COUNT(suspected_treated)::BIGINT AS n, AVG(suspected_treated)::DOUBLE AS mean,
       STDDEV_SAMP(suspected_treated)::DOUBLE AS std, MIN(suspected_treated)::DOUBLE AS min,
       QUANTILE_CONT(suspected_treated, 0.25)::DOUBLE AS q25, QUANTILE_CONT(suspected_treated, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(suspected_treated, 0.75)::DOUBLE AS q75, MAX(suspected_treated)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'suspected_discharged' AS column_name, COUNT(suspected_discharged)::BIGINT AS n, AVG(suspected_discharged)::DOUBLE AS mean,
       STDDEV_SAMP(suspected_discharged)::DOUBLE AS std, MIN(suspected_discharged)::DOUBLE AS min,
       QUANTILE_CONT(suspected_discharged, 0.25)::DOUBLE AS q25, QUANTILE_CONT(suspected_discharged, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(suspected_discharged, 0.75)::DOUBLE AS q75, MAX(suspected_discharged)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'cases' AS column_name, COUNT(cases)::BIGINT AS n, AVG(cases)::DOUBLE AS mean,
       STDDEV_SAMP(cases)::DOUBLE AS std, MIN(cases)::DOUBLE AS min,
       QUANTILE_CONT(cases, 0.25)::DOUBLE AS q25, QUANTILE_CONT(cases, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(cases, 0.75)::DOUBLE AS q75, MAX(cases)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'in_care' AS column_name, COUNT(in_care)::BIGINT AS n, AVG(in_care)::DOUBLE AS mean,
       STDDEV_SAMP(in_care)::DOUBLE AS std, MIN(in_care)::DOUBLE AS min,
       QUANTILE_CONT(in_care, 0.25)::DOUBLE AS q25, QUANTILE_CONT(in_care, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(in_care, 0.75)::DOUBLE AS q75, MAX(in_care)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'recovered' AS column_name, COUNT(recovered)::BIGINT AS n, AVG(recovered)::DOUBLE AS mean,
       STDDEV_SAMP(recovered)::DOUBLE AS std, MIN(recovered)::DOUBLE AS min,
       QUANTILE_CONT(recovered, 0.25)::DOUBLE AS q25, QUANTILE_CONT(recovered, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(recovered, 0.75)::DOUBLE AS q75, MAX(recovered)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'deaths' AS column_name, COUNT(deaths)::BIGINT AS n, AVG(deaths)::DOUBLE AS mean,
       STDDEV_SAMP(deaths)::DOUBLE AS std, MIN(deaths)::DOUBLE AS min,
       QUANTILE_CONT(deaths, 0.25)::DOUBLE AS q25, QUANTILE_CONT(deaths, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(deaths, 0.75)::DOUBLE AS q75, MAX(deaths)::DOUBLE AS max
FROM village_reports
UNION ALL
SELECT 'isolated' AS column_name, COUNT(isolated)::BIGINT AS n, AVG(isolated)::DOUBLE AS mean,
       STDDEV_SAMP(isolated)::DOUBLE AS std, MIN(isolated)::DOUBLE AS min,
       QUANTILE_CONT(isolated, 0.25)::DOUBLE AS q25, QUANTILE_CONT(isolated, 0.5)::DOUBLE AS q50,
       QUANTILE_CONT(isolated, 0.75)::DOUBLE AS q75, MAX(isolated)::DOUBLE AS max
FROM village_reports
