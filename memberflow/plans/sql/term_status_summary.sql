-- Terms per status.
SELECT status, count(*)::BIGINT AS terms FROM {{membership_terms}} t GROUP BY status
