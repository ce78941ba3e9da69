-- Opportunity times parsed.
SELECT opportunity_id, coalesce(CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(created_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(created_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d') END) AS created_at,
       coalesce(CASE WHEN regexp_matches(review_set_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(review_set_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(review_set_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(review_set_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(review_set_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(review_set_raw, '%Y-%m-%d') END) AS review_set_at,
       coalesce(CASE WHEN regexp_matches(review_done_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(review_done_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(review_done_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(review_done_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(review_done_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(review_done_raw, '%Y-%m-%d') END) AS review_done_at,
       coalesce(CASE WHEN regexp_matches(meeting_set_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(meeting_set_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(meeting_set_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(meeting_set_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(meeting_set_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(meeting_set_raw, '%Y-%m-%d') END) AS meeting_set_at,
       coalesce(CASE WHEN regexp_matches(order_date_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(order_date_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(order_date_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(order_date_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(order_date_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(order_date_raw, '%Y-%m-%d') END) AS order_at,
       coalesce(CASE WHEN regexp_matches(disposition_date_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(disposition_date_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(disposition_date_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(disposition_date_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(disposition_date_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(disposition_date_raw, '%Y-%m-%d') END) AS disposition_at,
       coalesce(CASE WHEN regexp_matches(meeting_done_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(meeting_done_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(meeting_done_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(meeting_done_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(meeting_done_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(meeting_done_raw, '%Y-%m-%d') END) AS meeting_done_at,
       coalesce(CASE WHEN regexp_matches(meeting_at_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(meeting_at_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(meeting_at_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(meeting_at_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(meeting_at_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(meeting_at_raw, '%Y-%m-%d') END) AS meeting_time_at
FROM {{opportunities_export_scan}} o
