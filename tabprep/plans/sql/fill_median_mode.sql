-- Nulls filled with medians and modes.
SELECT report_id,
       period,
       report_date,
       COALESCE(unit_id, (SELECT unit_id FROM village_reports WHERE unit_id IS NOT NULL GROUP BY unit_id ORDER BY COUNT(*) DESC, unit_id LIMIT 1)) AS unit_id,
       COALESCE(province, (SELECT province FROM village_reports WHERE province IS NOT NULL GROUP BY province ORDER BY COUNT(*) DESC, province LIMIT 1)) AS province,
       COALESCE(city, (SELECT city FROM village_reports WHERE city IS NOT NULL GROUP BY city ORDER BY COUNT(*) DESC, city LIMIT 1)) AS city,
       COALESCE(district, (SELECT district FROM village_reports WHERE district IS NOT NULL GROUP BY district ORDER BY COUNT(*) DESC, district LIMIT 1)) AS district,
       COALESCE(unit_name, (SELECT unit_name FROM village_reports WHERE unit_name IS NOT NULL GROUP BY unit_name ORDER BY COUNT(*) DESC, unit_name LIMIT 1)) AS unit_name,
       COALESCE(watched::DOUBLE, (SELECT QUANTILE_CONT(watched, 0.5)::DOUBLE FROM village_reports)) AS watched,
       COALESCE(watched_open::DOUBLE, (SELECT QUANTILE_CONT(watched_open, 0.5)::DOUBLE FROM village_reports)) AS watched_open,
       COALESCE(watched_closed::DOUBLE, (SELECT QUANTILE_CONT(watched_closed, 0.5)::DOUBLE FROM village_reports)) AS watched_closed,
       COALESCE(suspected::DOUBLE, (SELECT QUANTILE_CONT(suspected, 0.5)::DOUBLE FROM village_reports)) AS suspected,
       COALESCE(suspected_treated::DOUBLE, (SELECT QUANTILE_CONT(suspected_treated, 0.5)::DOUBLE FROM village_reports)) AS suspected_treated,
       COALESCE(suspected_discharged::DOUBLE, (SELECT QUANTILE_CONT(suspected_discharged, 0.5)::DOUBLE FROM village_reports)) AS suspected_discharged,
       COALESCE(cases::DOUBLE, (SELECT QUANTILE_CONT(cases, 0.5)::DOUBLE FROM village_reports)) AS cases,
       COALESCE(in_care::DOUBLE, (SELECT QUANTILE_CONT(in_care, 0.5)::DOUBLE FROM village_reports)) AS in_care,
       COALESCE(recovered::DOUBLE, (SELECT QUANTILE_CONT(recovered, 0.5)::DOUBLE FROM village_reports)) AS recovered,
       COALESCE(deaths::DOUBLE, (SELECT QUANTILE_CONT(deaths, 0.5)::DOUBLE FROM village_reports)) AS deaths,
       COALESCE(isolated::DOUBLE, (SELECT QUANTILE_CONT(isolated, 0.5)::DOUBLE FROM village_reports)) AS isolated,
       COALESCE(notes, (SELECT notes FROM village_reports WHERE notes IS NOT NULL GROUP BY notes ORDER BY COUNT(*) DESC, notes LIMIT 1)) AS notes,
       COALESCE(source_file, (SELECT source_file FROM village_reports WHERE source_file IS NOT NULL GROUP BY source_file ORDER BY COUNT(*) DESC, source_file LIMIT 1)) AS source_file,
       loaded_at
FROM village_reports
