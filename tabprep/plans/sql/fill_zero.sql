-- Every null replaced by zero.
SELECT COALESCE(report_id, 0)::BIGINT AS report_id,
       COALESCE(period, 0)::BIGINT AS period,
       report_date,
       COALESCE(unit_id, '0') AS unit_id,
       COALESCE(province, '0') AS province,
       COALESCE(city, '0') AS city,
       COALESCE(district, '0') AS district,
       COALESCE(unit_name, '0') AS unit_name,
       COALESCE(watched, 0)::BIGINT AS watched,
       COALESCE(watched_open, 0)::BIGINT AS watched_open,
       COALESCE(watched_closed, 0)::BIGINT AS watched_closed,
       COALESCE(suspected, 0)::BIGINT AS suspected,
       COALESCE(suspected_treated, 0)::BIGINT AS suspected_treated,
       COALESCE(suspected_discharged, 0)::BIGINT AS suspected_discharged,
       COALESCE(cases, 0)::BIGINT AS cases,
       COALESCE(in_care, 0)::BIGINT AS in_care,
       COALESCE(recovered, 0)::BIGINT AS recovered,
       COALESCE(deaths, 0)::BIGINT AS deaths,
       COALESCE(isolated, 0)::BIGINT AS isolated,
       COALESCE(notes, '0') AS notes,
       COALESCE(source_file, '0') AS source_file,
       loaded_at
FROM village_reports
