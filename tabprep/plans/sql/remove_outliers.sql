-- Rows inside the fences, one measure after another.
WITH f0 AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(cases, 0.25)::DOUBLE AS q1, QUANTILE_CONT(cases, 0.75)::DOUBLE AS q3 FROM village_reports)),
s0 AS (SELECT r.* FROM village_reports r, f0
  WHERE (SELECT COUNT(*) FROM village_reports x, f0 g WHERE x.cases < g.lo OR x.cases > g.hi) = 0
     OR r.cases BETWEEN f0.lo AND f0.hi),
f1 AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(recovered, 0.25)::DOUBLE AS q1, QUANTILE_CONT(recovered, 0.75)::DOUBLE AS q3 FROM s0)),
s1 AS (SELECT r.* FROM s0 r, f1
  WHERE (SELECT COUNT(*) FROM s0 x, f1 g WHERE x.recovered < g.lo OR x.recovered > g.hi) = 0
     OR r.recovered BETWEEN f1.lo AND f1.hi),
f2 AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
   FROM (SELECT QUANTILE_CONT(deaths, 0.25)::DOUBLE AS q1, QUANTILE_CONT(deaths, 0.75)::DOUBLE AS q3 FROM s1)),
s2 AS (SELECT r.* FROM s1 r, f2
  WHERE (SELECT COUNT(*) FROM s1 x, f2 g WHERE x.deaths < g.lo OR x.deaths > g.hi) = 0
     OR r.deaths BETWEEN f2.lo AND f2.hi)
SELECT * FROM s2
