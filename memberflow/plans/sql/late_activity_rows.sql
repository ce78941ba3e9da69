-- Late activity rows per export file.
SELECT export_file, count(*)::BIGINT AS rows, count_if(lag > 0)::BIGINT AS late_rows, coalesce(max(CASE WHEN lag > 0 THEN lag END), 0)::INTEGER AS max_lag_months
FROM (SELECT export_file,
        TRY_CAST(regexp_extract(export_file, '^activity_export_(\d{4})_(\d{2})\.csv$', 1) AS INTEGER) * 12
        + TRY_CAST(regexp_extract(export_file, '^activity_export_(\d{4})_(\d{2})\.csv$', 2) AS INTEGER) - 1
        - (year(m) * 12 + month(m) - 1) AS lag
      FROM (SELECT export_file, CASE WHEN regexp_matches(r, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(r, '%Y-%m-%d') END AS m
            FROM (SELECT export_file, CASE WHEN matched_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE matched_raw END AS r FROM attorney_activity) x) y) z
GROUP BY export_file
