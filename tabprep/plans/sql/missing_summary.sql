-- Null count and share per column, most missing first.
WITH t AS (
  SELECT COUNT(*) AS n_rows,
       COUNT(*) - COUNT(report_id) AS report_id,
       COUNT(*) - COUNT(period) AS period,
       COUNT(*) - COUNT(report_date) AS report_date,
       COUNT(*) - COUNT(unit_id) AS unit_id,
       COUNT(*) - COUNT(province) AS province,
       COUNT(*) - COUNT(city) AS city,
       COUNT(*) - COUNT(district) AS district,
       COUNT(*) - COUNT(unit_name) AS unit_name,
       COUNT(*) - COUNT(watched) AS watched,
       COUNT(*) - COUNT(watched_open) AS watched_open,
       COUNT(*) - COUNT(watched_closed) AS watched_closed,
       COUNT(*) - COUNT(suspected) AS suspected,
       COUNT(*) - COUNT(suspected_treated) AS suspected_treated,
       COUNT(*) - COUNT(suspected_discharged) AS suspected_discharged,
       COUNT(*) - COUNT(cases) AS cases,
       COUNT(*) - COUNT(in_care) AS in_care,
       COUNT(*) - COUNT(recovered) AS recovered,
       COUNT(*) - COUNT(deaths) AS deaths,
       COUNT(*) - COUNT(isolated) AS isolated,
       COUNT(*) - COUNT(notes) AS notes,
       COUNT(*) - COUNT(source_file) AS source_file,
       COUNT(*) - COUNT(loaded_at) AS loaded_at
  FROM village_reports),
u AS (UNPIVOT t ON report_id, period, report_date, unit_id, province, city, district, unit_name, watched, watched_open, watched_closed, suspected, suspected_treated, suspected_discharged, cases, in_care, recovered, deaths, isolated, notes, source_file, loaded_at INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::BIGINT AS null_count,
       100.0::DOUBLE * null_count / n_rows AS null_pct,
       100.0::DOUBLE - 100.0::DOUBLE * null_count / n_rows AS complete_pct,
       CAST(ROW_NUMBER() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS missing_rank
FROM u
