-- Fixed-edge length labels.
SELECT deal_id, seq, months, CASE WHEN months >= 0 AND months <= 12 THEN 'Less than 1 year'
  WHEN months > 12 AND months <= 18 THEN '1-2 years' WHEN months > 18 AND months <= 36 THEN '2-3 years'
  WHEN months > 36 AND months <= 60 THEN '3-5 years' END AS fixed_length_bin FROM {{membership_terms}} t
