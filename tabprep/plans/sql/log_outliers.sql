-- log1p of measures that have outliers and only positive values.
SELECT v.report_id,
       v.period,
       v.report_date,
       v.unit_id,
       v.province,
       v.city,
       v.district,
       v.unit_name,
       v.watched,
       v.watched_open,
       v.watched_closed,
       v.suspected,
       v.suspected_treated,
       v.suspected_discharged,
       CASE WHEN (SELECT COUNT(*) FROM village_reports, (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(cases, 0.25)::DOUBLE AS q1, QUANTILE_CONT(cases, 0.75)::DOUBLE AS q3 FROM village_reports)) f WHERE cases < f.lo OR cases > f.hi) > 0
             AND (SELECT COUNT(*) FILTER (WHERE cases > 0) = COUNT(*) FROM village_reports)
            THEN LN(1 + v.cases::DOUBLE) ELSE v.cases::DOUBLE END AS cases,
       v.in_care,
       CASE WHEN (SELECT COUNT(*) FROM village_reports, (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(recovered, 0.25)::DOUBLE AS q1, QUANTILE_CONT(recovered, 0.75)::DOUBLE AS q3 FROM village_reports)) f WHERE recovered < f.lo OR recovered > f.hi) > 0
             AND (SELECT COUNT(*) FILTER (WHERE recovered > 0) = COUNT(*) FROM village_reports)
            THEN LN(1 + v.recovered::DOUBLE) ELSE v.recovered::DOUBLE END AS recovered,
       CASE WHEN (SELECT COUNT(*) FROM village_reports, (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(deaths, 0.25)::DOUBLE AS q1, QUANTILE_CONT(deaths, 0.75)::DOUBLE AS q3 FROM village_reports)) f WHERE deaths < f.lo OR deaths > f.hi) > 0
             AND (SELECT COUNT(*) FILTER (WHERE deaths > 0) = COUNT(*) FROM village_reports)
            THEN LN(1 + v.deaths::DOUBLE) ELSE v.deaths::DOUBLE END AS deaths,
       v.isolated,
       v.notes,
       v.source_file,
       v.loaded_at
FROM village_reports v
