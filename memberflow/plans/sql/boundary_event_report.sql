-- Opportunity times counting for several terms.
SELECT c.account_id, c.created_at, count(*)::BIGINT AS terms_matched, max(c.oppty_count)::BIGINT AS oppty_count
FROM {{membership_terms}} t JOIN {{opportunity_category_counts}} c ON t.account_id = c.account_id AND c.created_at >= t.start_date AND c.created_at <= t.end_date
GROUP BY c.account_id, c.created_at HAVING count(*) >= 2
