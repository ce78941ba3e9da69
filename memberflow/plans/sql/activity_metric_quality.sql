-- Metric quality counts.
WITH a AS (SELECT CASE WHEN matched_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE matched_count END AS matched_count, CASE WHEN has_login IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE has_login END AS has_login, CASE WHEN avg_attys_per_case IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE avg_attys_per_case END AS avg_attys_per_case, CASE WHEN engaged_or_hired_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE engaged_or_hired_count END AS engaged_or_hired_count, CASE WHEN response_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE response_count END AS response_count, CASE WHEN calendaring_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE calendaring_count END AS calendaring_count, CASE WHEN viewed_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE viewed_count END AS viewed_count, CASE WHEN avg_response_hours IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE avg_response_hours END AS avg_response_hours, CASE WHEN engaged_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE engaged_count END AS engaged_count FROM attorney_activity)
SELECT 'matched_count' AS metric, count(*)::BIGINT AS rows, count_if(matched_count IS NULL)::BIGINT AS nulls, count_if(contains(matched_count, ','))::BIGINT AS grouped, count_if(matched_count IS NOT NULL AND NOT regexp_matches(regexp_replace(matched_count, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'has_login' AS metric, count(*)::BIGINT AS rows, count_if(has_login IS NULL)::BIGINT AS nulls, count_if(contains(has_login, ','))::BIGINT AS grouped, count_if(has_login IS NOT NULL AND NOT regexp_matches(regexp_replace(has_login, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'avg_attys_per_case' AS metric, count(*)::BIGINT AS rows, count_if(avg_attys_per_case IS NULL)::BIGINT AS nulls, count_if(contains(avg_attys_per_case, ','))::BIGINT AS grouped, count_if(avg_attys_per_case IS NOT NULL AND NOT regexp_matches(regexp_replace(avg_attys_per_case, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'engaged_or_hired_count' AS metric, count(*)::BIGINT AS rows, count_if(engaged_or_hired_count IS NULL)::BIGINT AS nulls, count_if(contains(engaged_or_hired_count, ','))::BIGINT AS grouped, count_if(engaged_or_hired_count IS NOT NULL AND NOT regexp_matches(regexp_replace(engaged_or_hired_count, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'response_count' AS metric, count(*)::BIGINT AS rows, count_if(response_count IS NULL)::BIGINT AS nulls, count_if(contains(response_count, ','))::BIGINT AS grouped, count_if(response_count IS NOT NULL AND NOT regexp_matches(regexp_replace(response_count, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'calendaring_count' AS metric, count(*)::BIGINT AS rows, count_if(calendaring_count IS NULL)::BIGINT AS nulls, count_if(contains(calendaring_count, ','))::BIGINT AS grouped, count_if(calendaring_count IS NOT NULL AND NOT regexp_matches(regexp_replace(calendaring_count, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'viewed_count' AS metric, count(*)::BIGINT AS rows, count_if(viewed_count IS NULL)::BIGINT AS nulls, count_if(contains(viewed_count, ','))::BIGINT AS grouped, count_if(viewed_count IS NOT NULL AND NOT regexp_matches(regexp_replace(viewed_count, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'avg_response_hours' AS metric, count(*)::BIGINT AS rows, count_if(avg_response_hours IS NULL)::BIGINT AS nulls, count_if(contains(avg_response_hours, ','))::BIGINT AS grouped, count_if(avg_response_hours IS NOT NULL AND NOT regexp_matches(regexp_replace(avg_response_hours, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
UNION ALL
SELECT 'engaged_count' AS metric, count(*)::BIGINT AS rows, count_if(engaged_count IS NULL)::BIGINT AS nulls, count_if(contains(engaged_count, ','))::BIGINT AS grouped, count_if(engaged_count IS NOT NULL AND NOT regexp_matches(regexp_replace(engaged_count, '[,$%\s]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))::BIGINT AS non_numeric FROM a
