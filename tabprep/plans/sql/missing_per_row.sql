-- Histogram of null cells per row.
SELECT nulls_in_row, COUNT(*)::BIGINT AS rows, nulls_in_row = 0 AS complete
FROM (SELECT CAST((report_id IS NULL)::INTEGER + (period IS NULL)::INTEGER + (report_date IS NULL)::INTEGER + (unit_id IS NULL)::INTEGER + (province IS NULL)::INTEGER + (city IS NULL)::INTEGER + (district IS NULL)::INTEGER + (unit_name IS NULL)::INTEGER + (watched IS NULL)::INTEGER + (watched_open IS NULL)::INTEGER + (watched_closed IS NULL)::INTEGER + (suspected IS NULL)::INTEGER + (suspected_treated IS NULL)::INTEGER + (suspected_discharged IS NULL)::INTEGER + (cases IS NULL)::INTEGER + (in_care IS NULL)::INTEGER + (recovered IS NULL)::INTEGER + (deaths IS NULL)::INTEGER + (isolated IS NULL)::INTEGER + (notes IS NULL)::INTEGER + (source_file IS NULL)::INTEGER + (loaded_at IS NULL)::INTEGER AS INTEGER) AS nulls_in_row FROM village_reports)
GROUP BY nulls_in_row
