-- Deal rows with an opportunity id.
SELECT * FROM {{deals_export_scan}} d WHERE opportunity_id IS NOT NULL
