-- Yes/no integrity checks.
WITH t AS (SELECT COUNT(*) AS n_rows, COALESCE(BOOL_OR(report_id IS NULL OR period IS NULL OR report_date IS NULL OR unit_id IS NULL OR province IS NULL OR city IS NULL OR district IS NULL OR unit_name IS NULL OR watched IS NULL OR watched_open IS NULL OR watched_closed IS NULL OR suspected IS NULL OR suspected_treated IS NULL OR suspected_discharged IS NULL OR cases IS NULL OR in_care IS NULL OR recovered IS NULL OR deaths IS NULL OR isolated IS NULL OR notes IS NULL OR source_file IS NULL OR loaded_at IS NULL), FALSE) AS has_null,
                  COUNT(*) FILTER (WHERE cases < 0 OR recovered < 0 OR deaths < 0) AS neg_rows FROM village_reports),
d AS (SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM village_reports))
SELECT has_null, n_rows > distinct_rows AS has_duplicate_row, neg_rows > 0 AS has_negative_measure,
       neg_rows::BIGINT AS negative_measure_rows
FROM t, d
