-- Recovery and mortality rates.
SELECT report_id, cases AS total_cases,
       CASE WHEN cases > 0 THEN recovered::DOUBLE / cases ELSE 0.0::DOUBLE END AS recovery_rate,
       CASE WHEN cases > 0 THEN deaths::DOUBLE / cases ELSE 0.0::DOUBLE END AS mortality_rate,
       in_care AS active_cases
FROM village_reports
