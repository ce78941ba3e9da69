-- Deals without flagged waitlist ids.
SELECT * FROM {{drop_footer_rows}} d
WHERE deal_id NOT IN (SELECT deal_id FROM {{waitlist_flag}} f WHERE waitlisted)
