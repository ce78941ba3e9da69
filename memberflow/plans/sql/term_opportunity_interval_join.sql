-- Left interval join of terms and counts.
WITH t AS {{membership_terms}}, c AS {{opportunity_category_counts}},
base AS (SELECT * FROM t WHERE account_id IN (SELECT account_id FROM c)),
p AS (SELECT b.deal_id, b.seq, b.account_id, b.start_date, b.end_date, c.created_at, c.oppty_count FROM base b JOIN c
      ON b.account_id = c.account_id AND c.created_at >= b.start_date AND c.created_at <= b.end_date)
SELECT * FROM p
UNION ALL
SELECT deal_id, seq, account_id, start_date, end_date, NULL::TIMESTAMP, NULL::BIGINT FROM base b
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.deal_id = b.deal_id AND p.seq = b.seq)
