-- Quality counts per calendar day of load over every row, repeats included.
SELECT CAST(loaded_at AS DATE) AS load_date,
       count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - report_date > 1) AS late_rows,
       count(*) FILTER (WHERE cases IS NULL OR recovered IS NULL OR deaths IS NULL)
         AS null_measure_rows,
       count(*) FILTER (WHERE watched < 0 OR watched_open < 0 OR watched_closed < 0
         OR suspected < 0 OR suspected_treated < 0 OR suspected_discharged < 0 OR cases < 0
         OR in_care < 0 OR recovered < 0 OR deaths < 0 OR isolated < 0) AS negative_rows,
       count(*) FILTER (WHERE coalesce(watched <> watched_open + watched_closed, false)
         OR coalesce(suspected <> suspected_treated + suspected_discharged, false)
         OR coalesce(cases <> in_care + recovered + deaths + isolated, false))
         AS broken_sum_rows
FROM village_reports
GROUP BY 1
