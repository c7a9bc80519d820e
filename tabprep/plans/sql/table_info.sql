-- Rows, columns and cells of the report table.
SELECT COUNT(*)::BIGINT AS row_count, 22::BIGINT AS column_count,
       (COUNT(*) * 22)::BIGINT AS cell_count
FROM village_reports
