-- IQR outliers per measure.
SELECT 'cases' AS column_name, f.q1, f.q3, f.iqr, f.lo AS lower, f.hi AS upper,
       (SELECT COUNT(*) FROM village_reports WHERE cases < f.lo OR cases > f.hi)::BIGINT AS outlier_count,
       100.0::DOUBLE * (SELECT COUNT(*) FROM village_reports WHERE cases < f.lo OR cases > f.hi) / (SELECT COUNT(*) FROM village_reports) AS outlier_pct,
       (SELECT COALESCE(LIST(DISTINCT cases::BIGINT ORDER BY cases::BIGINT), []::BIGINT[]) FROM village_reports WHERE cases < f.lo OR cases > f.hi) AS outlier_values
FROM (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(cases, 0.25)::DOUBLE AS q1, QUANTILE_CONT(cases, 0.75)::DOUBLE AS q3 FROM village_reports)) f
UNION ALL
SELECT 'recovered' AS column_name, f.q1, f.q3, f.iqr, f.lo AS lower, f.hi AS upper,
       (SELECT COUNT(*) FROM village_reports WHERE recovered < f.lo OR recovered > f.hi)::BIGINT AS outlier_count,
       100.0::DOUBLE * (SELECT COUNT(*) FROM village_reports WHERE recovered < f.lo OR recovered > f.hi) / (SELECT COUNT(*) FROM village_reports) AS outlier_pct,
       (SELECT COALESCE(LIST(DISTINCT recovered::BIGINT ORDER BY recovered::BIGINT), []::BIGINT[]) FROM village_reports WHERE recovered < f.lo OR recovered > f.hi) AS outlier_values
FROM (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(recovered, 0.25)::DOUBLE AS q1, QUANTILE_CONT(recovered, 0.75)::DOUBLE AS q3 FROM village_reports)) f
UNION ALL
SELECT 'deaths' AS column_name, f.q1, f.q3, f.iqr, f.lo AS lower, f.hi AS upper,
       (SELECT COUNT(*) FROM village_reports WHERE deaths < f.lo OR deaths > f.hi)::BIGINT AS outlier_count,
       100.0::DOUBLE * (SELECT COUNT(*) FROM village_reports WHERE deaths < f.lo OR deaths > f.hi) / (SELECT COUNT(*) FROM village_reports) AS outlier_pct,
       (SELECT COALESCE(LIST(DISTINCT deaths::BIGINT ORDER BY deaths::BIGINT), []::BIGINT[]) FROM village_reports WHERE deaths < f.lo OR deaths > f.hi) AS outlier_values
FROM (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(deaths, 0.25)::DOUBLE AS q1, QUANTILE_CONT(deaths, 0.75)::DOUBLE AS q3 FROM village_reports)) f
