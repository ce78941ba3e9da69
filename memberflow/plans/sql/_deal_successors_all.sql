-- Deals with the next deal of their account.
SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY start_date ASC NULLS LAST, account_id, mtype, months, length_bin, pos) AS seq
FROM (SELECT deal_id, account_id, activated_at AS start_date, mtype, months, length_bin,
             row_number() OVER w AS pos, lead(activated_at) OVER w AS next_start, lead(mtype) OVER w AS next_type,
             lead(1) OVER w IS NOT NULL AS has_successor
      FROM {{_binned_deals}} b WHERE account_id IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY activated_at ASC NULLS LAST, deal_id, mtype, months, length_bin)) s
