-- Deal export with missing-value tokens as null.
SELECT CASE WHEN deal_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE deal_id END AS deal_id,
       CASE WHEN account_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE account_id END AS account_id,
       CASE WHEN opportunity_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE opportunity_id END AS opportunity_id,
       CASE WHEN deal_name IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE deal_name END AS deal_name,
       CASE WHEN created_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE created_raw END AS created_raw,
       CASE WHEN activated_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE activated_raw END AS activated_raw,
       CASE WHEN membership_type IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE membership_type END AS membership_type,
       CASE WHEN membership_length IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE membership_length END AS membership_length,
       CASE WHEN installments IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE installments END AS installments,
       CASE WHEN area_1 IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE area_1 END AS area_1,
       CASE WHEN area_2 IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE area_2 END AS area_2,
       CASE WHEN area_3 IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE area_3 END AS area_3,
       CASE WHEN area_4 IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE area_4 END AS area_4,
       CASE WHEN area_5 IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE area_5 END AS area_5,
       CASE WHEN auto_renewal_date IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE auto_renewal_date END AS auto_renewal_date,
       CASE WHEN opt_out_window_start IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE opt_out_window_start END AS opt_out_window_start,
       CASE WHEN opt_out_window_end IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE opt_out_window_end END AS opt_out_window_end,
       CASE WHEN opt_out_received IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE opt_out_received END AS opt_out_received
FROM deals
