-- Z-scores of the count columns.
SELECT report_id,
       CASE WHEN watched IS NULL THEN NULL WHEN (SELECT STDDEV_POP(watched) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (watched - (SELECT AVG(watched) FROM village_reports)) / (SELECT STDDEV_POP(watched) FROM village_reports) END::DOUBLE AS watched,
       CASE WHEN watched_open IS NULL THEN NULL WHEN (SELECT STDDEV_POP(watched_open) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (watched_open - (SELECT AVG(watched_open) FROM village_reports)) / (SELECT STDDEV_POP(watched_open) FROM village_reports) END::DOUBLE AS watched_open,
       CASE WHEN watched_closed IS NULL THEN NULL WHEN (SELECT STDDEV_POP(watched_closed) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (watched_closed - (SELECT AVG(watched_closed) FROM village_reports)) / (SELECT STDDEV_POP(watched_closed) FROM village_reports) END::DOUBLE AS watched_closed,
       CASE WHEN suspected IS NULL THEN NULL WHEN (SELECT STDDEV_POP(suspected) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (suspected - (SELECT AVG(suspected) FROM village_reports)) / (SELECT STDDEV_POP(suspected) FROM village_reports) END::DOUBLE AS suspected,
       CASE WHEN suspected_treated IS NULL THEN NULL WHEN (SELECT STDDEV_POP(suspected_treated) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (suspected_treated - (SELECT AVG(suspected_treated) FROM village_reports)) / (SELECT STDDEV_POP(suspected_treated) FROM village_reports) END::DOUBLE AS suspected_treated,
       CASE WHEN suspected_discharged IS NULL THEN NULL WHEN (SELECT STDDEV_POP(suspected_discharged) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (suspected_discharged - (SELECT AVG(suspected_discharged) FROM village_reports)) / (SELECT STDDEV_POP(suspected_discharged) FROM village_reports) END::DOUBLE AS suspected_discharged,
       CASE WHEN cases IS NULL THEN NULL WHEN (SELECT STDDEV_POP(cases) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (cases - (SELECT AVG(cases) FROM village_reports)) / (SELECT STDDEV_POP(cases) FROM village_reports) END::DOUBLE AS cases,
       CASE WHEN in_care IS NULL THEN NULL WHEN (SELECT STDDEV_POP(in_care) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (in_care - (SELECT AVG(in_care) FROM village_reports)) / (SELECT STDDEV_POP(in_care) FROM village_reports) END::DOUBLE AS in_care,
       CASE WHEN recovered IS NULL THEN NULL WHEN (SELECT STDDEV_POP(recovered) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (recovered - (SELECT AVG(recovered) FROM village_reports)) / (SELECT STDDEV_POP(recovered) FROM village_reports) END::DOUBLE AS recovered,
       CASE WHEN deaths IS NULL THEN NULL WHEN (SELECT STDDEV_POP(deaths) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (deaths - (SELECT AVG(deaths) FROM village_reports)) / (SELECT STDDEV_POP(deaths) FROM village_reports) END::DOUBLE AS deaths,
       CASE WHEN isolated IS NULL THEN NULL WHEN (SELECT STDDEV_POP(isolated) FROM village_reports) = 0 THEN 0.0::DOUBLE ELSE (isolated - (SELECT AVG(isolated) FROM village_reports)) / (SELECT STDDEV_POP(isolated) FROM village_reports) END::DOUBLE AS isolated
FROM village_reports
