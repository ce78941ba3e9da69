-- Deal successors.
SELECT deal_id, seq::INTEGER AS seq, account_id, start_date, next_start, next_type, has_successor FROM {{_deal_successors_all}} s
