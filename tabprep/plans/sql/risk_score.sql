-- Composite risk score.
WITH c AS (
  SELECT report_id, COALESCE(cases, 0)::DOUBLE AS a,
         COALESCE(CASE WHEN cases > 0 THEN deaths::DOUBLE / cases ELSE 0.0 END, 0.0)::DOUBLE AS b,
         COALESCE(in_care, 0)::DOUBLE AS c
  FROM village_reports),
m AS (SELECT AVG(a) ma, STDDEV_POP(a) sa, AVG(b) mb, STDDEV_POP(b) sb, AVG(c) mc, STDDEV_POP(c) sc FROM c)
SELECT report_id,
       ((CASE WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END)
      + (CASE WHEN sb = 0 THEN 0.0 ELSE (b - mb) / sb END)
      + (CASE WHEN sc = 0 THEN 0.0 ELSE (c - mc) / sc END)) / 3.0::DOUBLE AS risk_score
FROM c, m
