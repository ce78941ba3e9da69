-- Contactable opportunities with parsed milestone times.
SELECT o.*, coalesce(CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(created_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(created_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d') END) AS created_at, coalesce(CASE WHEN regexp_matches(review_set_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(review_set_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(review_set_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(review_set_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(review_set_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(review_set_raw, '%Y-%m-%d') END) AS review_set_at, coalesce(CASE WHEN regexp_matches(review_done_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(review_done_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(review_done_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(review_done_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(review_done_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(review_done_raw, '%Y-%m-%d') END) AS review_done_at, coalesce(CASE WHEN regexp_matches(meeting_set_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(meeting_set_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(meeting_set_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(meeting_set_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(meeting_set_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(meeting_set_raw, '%Y-%m-%d') END) AS meeting_set_at, ((opportunity_id IS NULL)::INTEGER + (account_id IS NULL)::INTEGER + (contact_id IS NULL)::INTEGER + (opportunity_name IS NULL)::INTEGER + (stage IS NULL)::INTEGER + (lead_source IS NULL)::INTEGER + (created_raw IS NULL)::INTEGER + (review_set_raw IS NULL)::INTEGER + (review_done_raw IS NULL)::INTEGER + (meeting_set_raw IS NULL)::INTEGER + (order_date_raw IS NULL)::INTEGER + (disposition_date_raw IS NULL)::INTEGER + (meeting_done_raw IS NULL)::INTEGER + (meeting_at_raw IS NULL)::INTEGER + (number_of_opportunities IS NULL)::INTEGER) / 15.0 AS missing_share
FROM {{opportunities_export_scan}} o WHERE contact_id IS NOT NULL
