-- Opportunity position against each term.
SELECT t.deal_id, t.seq, c.opportunity_id,
  CASE WHEN c.created_at >= t.start_date AND c.created_at <= t.end_date THEN 'within range' WHEN c.created_at < t.start_date THEN 'below start date'
       WHEN c.created_at > t.end_date THEN 'higher than end date' ELSE 'Please check' END AS position
FROM {{membership_terms}} t JOIN {{closed_opportunities}} c ON t.account_id = c.account_id
