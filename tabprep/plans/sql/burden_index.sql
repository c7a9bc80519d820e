-- Weighted case burden.
SELECT report_id,
       1.0::DOUBLE * cases + 3.0::DOUBLE * deaths + 1.5::DOUBLE * (cases - recovered - deaths) AS burden
FROM village_reports
