-- Deal rows per cleaning checkpoint.
SELECT * FROM (VALUES
  (1, 'raw_rows', (SELECT count(*) FROM deals)),
  (2, 'after_footer_removal', (SELECT count(*) FROM {{drop_footer_rows}} a)),
  (3, 'after_waitlist_removal', (SELECT count(*) FROM {{waitlist_exclusion}} b)),
  (4, 'after_completeness_filter', (SELECT count(*) FROM {{deal_row_completeness}} c)),
  (5, 'after_length_parsing', (SELECT count(*) FROM {{_cleaned_deals}} d)),
  (6, 'dated_terms', (SELECT count(*) FROM {{_cleaned_deals}} e WHERE account_id IS NOT NULL AND activated_at IS NOT NULL)),
  (7, 'labelled_terms', (SELECT count(*) FROM {{membership_terms}} f))
) v(step, checkpoint, row_count)
