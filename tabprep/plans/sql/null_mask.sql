-- Per-row missing-value indicators.
SELECT report_id,
       (report_id IS NULL)::INTEGER AS null_report_id,
       (period IS NULL)::INTEGER AS null_period,
       (report_date IS NULL)::INTEGER AS null_report_date,
       (unit_id IS NULL)::INTEGER AS null_unit_id,
       (province IS NULL)::INTEGER AS null_province,
       (city IS NULL)::INTEGER AS null_city,
       (district IS NULL)::INTEGER AS null_district,
       (unit_name IS NULL)::INTEGER AS null_unit_name,
       (watched IS NULL)::INTEGER AS null_watched,
       (watched_open IS NULL)::INTEGER AS null_watched_open,
       (watched_closed IS NULL)::INTEGER AS null_watched_closed,
       (suspected IS NULL)::INTEGER AS null_suspected,
       (suspected_treated IS NULL)::INTEGER AS null_suspected_treated,
       (suspected_discharged IS NULL)::INTEGER AS null_suspected_discharged,
       (cases IS NULL)::INTEGER AS null_cases,
       (in_care IS NULL)::INTEGER AS null_in_care,
       (recovered IS NULL)::INTEGER AS null_recovered,
       (deaths IS NULL)::INTEGER AS null_deaths,
       (isolated IS NULL)::INTEGER AS null_isolated,
       (notes IS NULL)::INTEGER AS null_notes,
       (source_file IS NULL)::INTEGER AS null_source_file,
       (loaded_at IS NULL)::INTEGER AS null_loaded_at
FROM village_reports
