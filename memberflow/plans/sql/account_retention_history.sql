-- Account membership history.
SELECT account_id, count(*)::BIGINT AS terms, count_if(status = 'Renewal')::BIGINT AS renewals,
       count_if(status = 'expired, with 3 months grace period')::BIGINT AS churned, min(start_date) AS first_start, max(end_date) AS last_end,
       arg_max(status, (start_date, deal_id, seq)) AS latest_status
FROM {{membership_terms}} t GROUP BY account_id
