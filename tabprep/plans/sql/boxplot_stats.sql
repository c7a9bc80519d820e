-- Box-plot figures per measure.
SELECT 'cases' AS column_name, f.q1, (SELECT QUANTILE_CONT(cases, 0.5)::DOUBLE FROM village_reports) AS median, f.q3, f.iqr,
       (SELECT MIN(cases)::DOUBLE FROM village_reports WHERE cases >= f.lo) AS whisker_low,
       (SELECT MAX(cases)::DOUBLE FROM village_reports WHERE cases <= f.hi) AS whisker_high,
       (SELECT COUNT(*) FROM village_reports WHERE cases < f.lo OR cases > f.hi)::BIGINT AS outlier_count
FROM (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(cases, 0.25)::DOUBLE AS q1, QUANTILE_CONT(cases, 0.75)::DOUBLE AS q3 FROM village_reports)) f
UNION ALL
SELECT 'recovered' AS column_name, f.q1, (SELECT QUANTILE_CONT(recovered, 0.5)::DOUBLE FROM village_reports) AS median, f.q3, f.iqr,
       (SELECT MIN(recovered)::DOUBLE FROM village_reports WHERE recovered >= f.lo) AS whisker_low,
       (SELECT MAX(recovered)::DOUBLE FROM village_reports WHERE recovered <= f.hi) AS whisker_high,
       (SELECT COUNT(*) FROM village_reports WHERE recovered < f.lo OR recovered > f.hi)::BIGINT AS outlier_count
FROM (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(recovered, 0.25)::DOUBLE AS q1, QUANTILE_CONT(recovered, 0.75)::DOUBLE AS q3 FROM village_reports)) f
UNION ALL
SELECT 'deaths' AS column_name, f.q1, (SELECT QUANTILE_CONT(deaths, 0.5)::DOUBLE FROM village_reports) AS median, f.q3, f.iqr,
       (SELECT MIN(deaths)::DOUBLE FROM village_reports WHERE deaths >= f.lo) AS whisker_low,
       (SELECT MAX(deaths)::DOUBLE FROM village_reports WHERE deaths <= f.hi) AS whisker_high,
       (SELECT COUNT(*) FROM village_reports WHERE deaths < f.lo OR deaths > f.hi)::BIGINT AS outlier_count
FROM (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(deaths, 0.25)::DOUBLE AS q1, QUANTILE_CONT(deaths, 0.75)::DOUBLE AS q3 FROM village_reports)) f
