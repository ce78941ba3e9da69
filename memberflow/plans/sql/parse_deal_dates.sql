-- Activation text parsed to a timestamp.
SELECT deal_id, activated_raw, coalesce(CASE WHEN regexp_matches(activated_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(activated_raw, '%Y-%m-%d') END, CASE WHEN regexp_matches(activated_raw, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(activated_raw, '%m/%d/%Y') END, CASE WHEN regexp_matches(activated_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(activated_raw, '%Y-%m-%d %H:%M:%S') END) AS activated_at FROM {{drop_footer_rows}} d
