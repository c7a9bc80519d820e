-- Report table without the notes column (no other column is entirely null in the data).
SELECT * EXCLUDE (notes) FROM village_reports
