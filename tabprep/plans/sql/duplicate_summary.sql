-- Surplus rows over whole rows and over the report key.
WITH n AS (SELECT COUNT(*) AS n_rows FROM village_reports),
d AS (SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM village_reports)),
k AS (SELECT COUNT(*) AS distinct_keys FROM (SELECT DISTINCT unit_id, district, report_date FROM village_reports))
SELECT n_rows::BIGINT AS rows, distinct_rows::BIGINT AS distinct_rows,
       (n_rows - distinct_rows)::BIGINT AS surplus_rows, distinct_keys::BIGINT AS distinct_keys,
       (n_rows - distinct_keys)::BIGINT AS surplus_key_rows
FROM n, d, k
