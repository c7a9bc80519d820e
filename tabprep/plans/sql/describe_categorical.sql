-- Summary of each text column.
SELECT 'unit_id' AS column_name,
       (SELECT COUNT(DISTINCT unit_id) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT unit_id FROM village_reports WHERE unit_id IS NOT NULL GROUP BY unit_id ORDER BY COUNT(*) DESC, unit_id LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE unit_id IS NOT NULL GROUP BY unit_id ORDER BY COUNT(*) DESC, unit_id LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(unit_id) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT unit_id AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
UNION ALL
SELECT 'province' AS column_name,
       (SELECT COUNT(DISTINCT province) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT province FROM village_reports WHERE province IS NOT NULL GROUP BY province ORDER BY COUNT(*) DESC, province LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE province IS NOT NULL GROUP BY province ORDER BY COUNT(*) DESC, province LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(province) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT province AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
UNION ALL
SELECT 'city' AS column_name,
       (SELECT COUNT(DISTINCT city) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT city FROM village_reports WHERE city IS NOT NULL GROUP BY city ORDER BY COUNT(*) DESC, city LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE city IS NOT NULL GROUP BY city ORDER BY COUNT(*) DESC, city LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(city) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT city AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
UNION ALL
SELECT 'district' AS column_name,
       (SELECT COUNT(DISTINCT district) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT district FROM village_reports WHERE district IS NOT NULL GROUP BY district ORDER BY COUNT(*) DESC, district LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE district IS NOT NULL GROUP BY district ORDER BY COUNT(*) DESC, district LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(district) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT district AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
UNION ALL
SELECT 'unit_name' AS column_name,
       (SELECT COUNT(DISTINCT unit_name) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT unit_name FROM village_reports WHERE unit_name IS NOT NULL GROUP BY unit_name ORDER BY COUNT(*) DESC, unit_name LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE unit_name IS NOT NULL GROUP BY unit_name ORDER BY COUNT(*) DESC, unit_name LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(unit_name) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT unit_name AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
UNION ALL
SELECT 'notes' AS column_name,
       (SELECT COUNT(DISTINCT notes) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT notes FROM village_reports WHERE notes IS NOT NULL GROUP BY notes ORDER BY COUNT(*) DESC, notes LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE notes IS NOT NULL GROUP BY notes ORDER BY COUNT(*) DESC, notes LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(notes) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT notes AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
UNION ALL
SELECT 'source_file' AS column_name,
       (SELECT COUNT(DISTINCT source_file) FROM village_reports)::BIGINT AS distinct_count,
       (SELECT source_file FROM village_reports WHERE source_file IS NOT NULL GROUP BY source_file ORDER BY COUNT(*) DESC, source_file LIMIT 1) AS mode,
       (SELECT COUNT(*) FROM village_reports WHERE source_file IS NOT NULL GROUP BY source_file ORDER BY COUNT(*) DESC, source_file LIMIT 1)::BIGINT AS mode_count,
       (SELECT COUNT(*) - COUNT(source_file) FROM village_reports)::BIGINT AS null_count,
       (SELECT COALESCE(LIST(x ORDER BY x NULLS FIRST), []::VARCHAR[]) FROM
          (SELECT DISTINCT source_file AS x FROM village_reports ORDER BY x NULLS FIRST LIMIT 10)) AS examples
