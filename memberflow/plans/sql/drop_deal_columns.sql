-- Deals without unread columns.
SELECT deal_id, account_id, opportunity_id, activated_raw, membership_type, membership_length, installments, area_1, area_2, area_3, area_4, area_5 FROM {{deals_export_scan}} d
