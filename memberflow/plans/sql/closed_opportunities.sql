-- Closed opportunities.
SELECT opportunity_id, account_id, contact_id, stage, coalesce(lead_source, 'SELF GEN') AS lead_source, created_at, review_set_at,
       review_done_at, meeting_set_at, CASE WHEN stage = 'Deal' THEN 'Deal'
  WHEN review_set_at IS NOT NULL AND review_done_at IS NULL AND meeting_set_at IS NULL THEN 'Case Review Set'
  WHEN review_set_at IS NOT NULL AND review_done_at IS NOT NULL AND meeting_set_at IS NULL THEN 'Case Review Completed'
  WHEN stage = 'No Deal' THEN CASE WHEN meeting_set_at IS NOT NULL THEN 'Enrollment Meeting Set' WHEN review_done_at IS NOT NULL THEN 'Case Review Completed'
                                   WHEN review_set_at IS NOT NULL THEN 'Case Review Set' ELSE 'Opportunity Created' END
  WHEN stage = 'Prospect or Lead' THEN 'Opportunity Created'
  WHEN stage IN ('Case Review Set', 'Case Review Completed', 'Enrollment Meeting Set') THEN stage
  ELSE 'Please Check' END AS dropout_stage, year(created_at)::INTEGER AS year,
       quarter(created_at)::INTEGER AS quarter, month(created_at)::INTEGER AS month,
       year(created_at)::VARCHAR || 'Q' || quarter(created_at)::VARCHAR AS quarter_period, missing_share, 'Closed' AS closed_status
FROM {{_opportunities_parsed}} p WHERE stage IN ('Deal', 'No Deal')
