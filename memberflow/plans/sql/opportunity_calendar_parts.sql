-- Calendar parts of creation.
SELECT opportunity_id, year(c)::INTEGER AS year, quarter(c)::INTEGER AS quarter, month(c)::INTEGER AS month,
       year(c)::VARCHAR || 'Q' || quarter(c)::VARCHAR AS quarter_period
FROM (SELECT opportunity_id, coalesce(CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(created_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(created_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d') END) AS c FROM {{opportunities_export_scan}} o WHERE contact_id IS NOT NULL) s
