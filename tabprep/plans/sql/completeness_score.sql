-- Overall completeness of the report table.
WITH t AS (SELECT COUNT(*) * 22 AS cells, (COUNT(*) - COUNT(report_id)) + (COUNT(*) - COUNT(period)) + (COUNT(*) - COUNT(report_date)) + (COUNT(*) - COUNT(unit_id)) + (COUNT(*) - COUNT(province)) + (COUNT(*) - COUNT(city)) + (COUNT(*) - COUNT(district)) + (COUNT(*) - COUNT(unit_name)) + (COUNT(*) - COUNT(watched)) + (COUNT(*) - COUNT(watched_open)) + (COUNT(*) - COUNT(watched_closed)) + (COUNT(*) - COUNT(suspected)) + (COUNT(*) - COUNT(suspected_treated)) + (COUNT(*) - COUNT(suspected_discharged)) + (COUNT(*) - COUNT(cases)) + (COUNT(*) - COUNT(in_care)) + (COUNT(*) - COUNT(recovered)) + (COUNT(*) - COUNT(deaths)) + (COUNT(*) - COUNT(isolated)) + (COUNT(*) - COUNT(notes)) + (COUNT(*) - COUNT(source_file)) + (COUNT(*) - COUNT(loaded_at)) AS null_cells FROM village_reports)
SELECT cells::BIGINT AS cells, null_cells::BIGINT AS null_cells,
       100.0::DOUBLE * (cells - null_cells) / cells AS completeness_pct
FROM t
