-- Activity exports bound by name.
SELECT a.account_id,
       CASE WHEN a.matched_raw IS NULL THEN NULL WHEN regexp_matches(a.matched_raw, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(a.matched_raw, '%Y-%m-%d') IS NOT NULL
            THEN try_strptime(a.matched_raw, '%Y-%m-%d') ELSE error('unparseable matched date') END AS matched_at,
       a.login_name, a.attorney_id,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'matched_count') THEN a.matched_count END AS matched_count,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'has_login') THEN a.has_login END AS has_login,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'avg_attys_per_case') THEN a.avg_attys_per_case END AS avg_attys_per_case,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'engaged_or_hired_count') THEN a.engaged_or_hired_count END AS engaged_or_hired_count,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'response_count') THEN a.response_count END AS response_count,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'calendaring_count') THEN a.calendaring_count END AS calendaring_count,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'viewed_count') THEN a.viewed_count END AS viewed_count,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'avg_response_hours') THEN a.avg_response_hours END AS avg_response_hours,
       CASE WHEN f.header IS NULL OR list_contains(f.header, 'engaged_count') THEN a.engaged_count END AS engaged_count,
       a.export_file, a.exported_at
FROM (SELECT CASE WHEN account_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE account_id END AS account_id, CASE WHEN matched_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE matched_raw END AS matched_raw, CASE WHEN login_name IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE login_name END AS login_name, CASE WHEN matched_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE matched_count END AS matched_count, CASE WHEN has_login IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE has_login END AS has_login, CASE WHEN avg_attys_per_case IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE avg_attys_per_case END AS avg_attys_per_case, CASE WHEN engaged_or_hired_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE engaged_or_hired_count END AS engaged_or_hired_count, CASE WHEN response_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE response_count END AS response_count, CASE WHEN calendaring_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE calendaring_count END AS calendaring_count, CASE WHEN viewed_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE viewed_count END AS viewed_count, CASE WHEN avg_response_hours IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE avg_response_hours END AS avg_response_hours, CASE WHEN engaged_count IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE engaged_count END AS engaged_count, CASE WHEN export_file IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE export_file END AS export_file, attorney_id, exported_at FROM attorney_activity) a
LEFT JOIN activity_files f ON a.export_file = f.file_name
