-- Measures zero-filled; notes (over half null) dropped.
SELECT report_id, period, report_date, unit_id, province, city, district, unit_name, watched, watched_open, watched_closed, suspected, suspected_treated, suspected_discharged, COALESCE(cases, 0) AS cases, in_care, COALESCE(recovered, 0) AS recovered, COALESCE(deaths, 0) AS deaths, isolated, source_file, loaded_at
FROM village_reports
