-- First rows in report id order.
SELECT * FROM village_reports ORDER BY report_id LIMIT 5
