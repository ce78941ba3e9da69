-- Terms repeating account, start and end.
SELECT account_id, start_date, end_date, count(*)::BIGINT AS term_count, count(DISTINCT deal_id)::BIGINT AS distinct_deals
FROM {{membership_terms}} t GROUP BY account_id, start_date, end_date HAVING count(*) > 1
