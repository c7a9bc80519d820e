-- Rows without any null.
SELECT * FROM village_reports
WHERE report_id IS NOT NULL
  AND period IS NOT NULL
  AND report_date IS NOT NULL
  AND unit_id IS NOT NULL
  AND province IS NOT NULL
  AND city IS NOT NULL
  AND district IS NOT NULL
  AND unit_name IS NOT NULL
  AND watched IS NOT NULL
  AND watched_open IS NOT NULL
  AND watched_closed IS NOT NULL
  AND suspected IS NOT NULL
  AND suspected_treated IS NOT NULL
  AND suspected_discharged IS NOT NULL
  AND cases IS NOT NULL
  AND in_care IS NOT NULL
  AND recovered IS NOT NULL
  AND deaths IS NOT NULL
  AND isolated IS NOT NULL
  AND notes IS NOT NULL
  AND source_file IS NOT NULL
  AND loaded_at IS NOT NULL
