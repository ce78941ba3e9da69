-- Opportunity export with missing-value tokens as null.
SELECT CASE WHEN opportunity_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE opportunity_id END AS opportunity_id,
       CASE WHEN account_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE account_id END AS account_id,
       CASE WHEN contact_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE contact_id END AS contact_id,
       CASE WHEN opportunity_name IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE opportunity_name END AS opportunity_name,
       CASE WHEN stage IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE stage END AS stage,
       CASE WHEN lead_source IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE lead_source END AS lead_source,
       CASE WHEN created_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE created_raw END AS created_raw,
       CASE WHEN review_set_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE review_set_raw END AS review_set_raw,
       CASE WHEN review_done_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE review_done_raw END AS review_done_raw,
       CASE WHEN meeting_set_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE meeting_set_raw END AS meeting_set_raw,
       CASE WHEN order_date_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE order_date_raw END AS order_date_raw,
       CASE WHEN disposition_date_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE disposition_date_raw END AS disposition_date_raw,
       CASE WHEN meeting_done_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE meeting_done_raw END AS meeting_done_raw,
       CASE WHEN meeting_at_raw IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE meeting_at_raw END AS meeting_at_raw,
       CASE WHEN number_of_opportunities IN ('', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'NaN', 'nan', 'None', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE number_of_opportunities END AS number_of_opportunities
FROM opportunities
