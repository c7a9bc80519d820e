WITH cells AS (
    UNPIVOT (SELECT DISTINCT province, city, notes, source_file FROM village_reports)
    ON province, city, notes, source_file INTO NAME column_name VALUE value
), levels AS (
    SELECT column_name, list(DISTINCT value) AS vals FROM cells GROUP BY column_name
    HAVING count(DISTINCT value) <= 10
)
SELECT report_id, list_sort(list_filter([
    CASE WHEN province IN (SELECT unnest(vals) FROM levels WHERE column_name = 'province') THEN 'province_' || province END,
    CASE WHEN city IN (SELECT unnest(vals) FROM levels WHERE column_name = 'city') THEN 'city_' || city END,
    CASE WHEN notes IN (SELECT unnest(vals) FROM levels WHERE column_name = 'notes') THEN 'notes_' || notes END,
    CASE WHEN source_file IN (SELECT unnest(vals) FROM levels WHERE column_name = 'source_file') THEN 'source_file_' || source_file END
], lambda x: x IS NOT NULL)) AS true_columns
FROM village_reports
