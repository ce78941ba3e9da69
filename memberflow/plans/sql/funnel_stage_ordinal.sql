-- Funnel positions.
SELECT opportunity_id, dropout_stage, o AS funnel_ordinal,
  CASE o WHEN 0 THEN 'Opportunity Created' WHEN 1 THEN 'Case Review Set' WHEN 2 THEN 'Case Review Completed' WHEN 3 THEN 'Enrollment Meeting Set' WHEN 4 THEN 'Deal' END AS funnel_stage
FROM (SELECT *, CASE dropout_stage WHEN 'Opportunity Created' THEN 0 WHEN 'Case Review Set' THEN 1 WHEN 'Case Review Completed' THEN 2
  WHEN 'Enrollment Meeting Set' THEN 3 WHEN 'Deal' THEN 4 END::INTEGER AS o FROM {{closed_opportunities}} c) s
