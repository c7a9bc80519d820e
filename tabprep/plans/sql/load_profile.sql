-- Column-by-column profile of the report table.
SELECT 'report_id' AS column_name, 'bigint' AS data_type, COUNT(report_id)::BIGINT AS non_null,
       (COUNT(*) - COUNT(report_id))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(report_id)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT report_id)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'period' AS column_name, 'bigint' AS data_type, COUNT(period)::BIGINT AS non_null,
       (COUNT(*) - COUNT(period))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(period)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT period)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'report_date' AS column_name, 'date' AS data_type, COUNT(report_date)::BIGINT AS non_null,
       (COUNT(*) - COUNT(report_date))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(report_date)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT report_date)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'unit_id' AS column_name, 'string' AS data_type, COUNT(unit_id)::BIGINT AS non_null,
       (COUNT(*) - COUNT(unit_id))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(unit_id)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT unit_id)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'province' AS column_name, 'string' AS data_type, COUNT(province)::BIGINT AS non_null,
       (COUNT(*) - COUNT(province))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(province)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT province)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'city' AS column_name, 'string' AS data_type, COUNT(city)::BIGINT AS non_null,
       (COUNT(*) - COUNT(city))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(city)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT city)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'district' AS column_name, 'string' AS data_type, COUNT(district)::BIGINT AS non_null,
       (COUNT(*) - COUNT(district))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(district)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT district)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'unit_name' AS column_name, 'string' AS data_type, COUNT(unit_name)::BIGINT AS non_null,
       (COUNT(*) - COUNT(unit_name))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(unit_name)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT unit_name)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'watched' AS column_name, 'bigint' AS data_type, COUNT(watched)::BIGINT AS non_null,
       (COUNT(*) - COUNT(watched))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(watched)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT watched)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'watched_open' AS column_name, 'bigint' AS data_type, COUNT(watched_open)::BIGINT AS non_null,
       (COUNT(*) - COUNT(watched_open))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(watched_open)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT watched_open)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'watched_closed' AS column_name, 'bigint' AS data_type, COUNT(watched_closed)::BIGINT AS non_null,
       (COUNT(*) - COUNT(watched_closed))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(watched_closed)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT watched_closed)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'suspected' AS column_name, 'bigint' AS data_type, COUNT(suspected)::BIGINT AS non_null,
       (COUNT(*) - COUNT(suspected))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(suspected)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT suspected)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'suspected_treated' AS column_name, 'bigint' AS data_type, COUNT(suspected_treated)::BIGINT AS non_null,
       (COUNT(*) - COUNT(suspected_treated))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(suspected_treated)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT suspected_treated)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'suspected_discharged' AS column_name, 'bigint' AS data_type, COUNT(suspected_discharged)::BIGINT AS non_null,
       (COUNT(*) - COUNT(suspected_discharged))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(suspected_discharged)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT suspected_discharged)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'cases' AS column_name, 'bigint' AS data_type, COUNT(cases)::BIGINT AS non_null,
       (COUNT(*) - COUNT(cases))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(cases)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT cases)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'in_care' AS column_name, 'bigint' AS data_type, COUNT(in_care)::BIGINT AS non_null,
       (COUNT(*) - COUNT(in_care))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(in_care)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT in_care)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'recovered' AS column_name, 'bigint' AS data_type, COUNT(recovered)::BIGINT AS non_null,
       (COUNT(*) - COUNT(recovered))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(recovered)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT recovered)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'deaths' AS column_name, 'bigint' AS data_type, COUNT(deaths)::BIGINT AS non_null,
       (COUNT(*) - COUNT(deaths))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(deaths)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT deaths)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'isolated' AS column_name, 'bigint' AS data_type, COUNT(isolated)::BIGINT AS non_null,
       (COUNT(*) - COUNT(isolated))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(isolated)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT isolated)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'notes' AS column_name, 'string' AS data_type, COUNT(notes)::BIGINT AS non_null,
       (COUNT(*) - COUNT(notes))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(notes)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT notes)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'source_file' AS column_name, 'string' AS data_type, COUNT(source_file)::BIGINT AS non_null,
       (COUNT(*) - COUNT(source_file))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(source_file)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT source_file)::BIGINT AS distinct_count
FROM village_reports
UNION ALL
SELECT 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(loaded_at)::BIGINT AS non_null,
       (COUNT(*) - COUNT(loaded_at))::BIGINT AS null_count, 100.0::DOUBLE * (COUNT(*) - COUNT(loaded_at)) / COUNT(*) AS null_pct,
       COUNT(DISTINCT loaded_at)::BIGINT AS distinct_count
FROM village_reports
