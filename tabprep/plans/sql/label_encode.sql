-- Sorted-order integer codes for province and city.
SELECT report_id, province, city,
       CAST(DENSE_RANK() OVER (ORDER BY COALESCE(province, 'nan')) - 1 AS INTEGER) AS province_encoded,
       CAST(DENSE_RANK() OVER (ORDER BY COALESCE(city, 'nan')) - 1 AS INTEGER) AS city_encoded
FROM village_reports
