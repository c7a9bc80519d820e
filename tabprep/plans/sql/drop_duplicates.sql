-- One row per distinct whole row.
SELECT DISTINCT * FROM village_reports
