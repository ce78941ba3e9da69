-- Missing share of contactable opportunities.
SELECT opportunity_id, ((opportunity_id IS NULL)::INTEGER + (account_id IS NULL)::INTEGER + (contact_id IS NULL)::INTEGER + (opportunity_name IS NULL)::INTEGER + (stage IS NULL)::INTEGER + (lead_source IS NULL)::INTEGER + (created_raw IS NULL)::INTEGER + (review_set_raw IS NULL)::INTEGER + (review_done_raw IS NULL)::INTEGER + (meeting_set_raw IS NULL)::INTEGER + (order_date_raw IS NULL)::INTEGER + (disposition_date_raw IS NULL)::INTEGER + (meeting_done_raw IS NULL)::INTEGER + (meeting_at_raw IS NULL)::INTEGER + (number_of_opportunities IS NULL)::INTEGER) / 15.0 AS missing_share FROM {{opportunities_export_scan}} o WHERE contact_id IS NOT NULL
