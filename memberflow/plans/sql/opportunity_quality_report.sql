-- Opportunity data-quality counts.
WITH o AS (SELECT *, coalesce(CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(created_raw, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(created_raw, '%m/%d/%Y %H:%M') END, CASE WHEN regexp_matches(created_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(created_raw, '%Y-%m-%d') END) AS created_at FROM {{opportunities_export_scan}} s)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM o)),
  ('null_contact', (SELECT count(*) FROM o WHERE contact_id IS NULL)),
  ('null_account', (SELECT count(*) FROM o WHERE account_id IS NULL)),
  ('unparseable_created', (SELECT count(*) FROM o WHERE created_raw IS NOT NULL AND created_at IS NULL)),
  ('closed', (SELECT count(*) FROM o WHERE stage IN ('Deal', 'No Deal'))),
  ('off_vocabulary_lead_source', (SELECT count(*) FROM o WHERE lead_source IS NOT NULL AND lead_source NOT IN ('AMRM Hand-off', 'APPT. SETTER', 'AUTO RENEWAL', 'CAMPAIGN', 'Closer Initiated', 'Corp Email Lead', 'EARLY RENEWAL', 'FINANCING LEAD', 'HOTLEAD-Calendly', 'HOTLEAD-LMWebForm', 'HOTLEAD-LinkedIn-LGF', 'HOTLEAD-email', 'HOTLEAD-other', 'HOTLEAD-phone', 'Hot Transfer', 'MM REFERRAL', 'Newsletter Lead', 'RENEWAL', 'Refer a Colleague', 'Revived Hotlead', 'SAVE', 'SELF GEN', 'Social Media Engagement', 'UPGRADE'))),
  ('shared_account_created', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM o WHERE account_id IS NOT NULL AND created_at IS NOT NULL
                                GROUP BY account_id, created_at HAVING count(*) > 1) g))
) v("check", row_count)
