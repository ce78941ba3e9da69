-- Labelled membership terms as of 2024-06-30.
SELECT deal_id, seq::INTEGER AS seq, account_id, start_date, end_date, months, length_bin, status FROM (
  SELECT *, CASE WHEN has_successor AND next_type = 'no value' THEN NULL
                 WHEN has_successor AND next_type IN ('Renewal', 'expired', 'active', 'expired, with 3 months grace period') THEN next_type
                 WHEN has_successor THEN 'Renewal'
                 WHEN end_date <= TIMESTAMP '2024-03-30' THEN 'expired, with 3 months grace period'
                 WHEN end_date <= TIMESTAMP '2024-06-30' THEN 'expired' ELSE 'active' END AS status
  FROM (SELECT *, coalesce(next_start, start_date + to_months(months)) AS end_date
        FROM {{_deal_successors_all}} s WHERE start_date IS NOT NULL) a) b
WHERE status IS NOT NULL
