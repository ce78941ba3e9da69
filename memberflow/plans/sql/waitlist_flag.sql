-- Waitlist deals without activation.
SELECT deal_id, deal_name, activated_raw,
       coalesce(contains(lower(deal_name), 'waitlist'), false) AND activated_raw IS NULL AS waitlisted
FROM {{drop_footer_rows}} d
