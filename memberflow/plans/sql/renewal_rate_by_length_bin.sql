-- Renewal rate per length bin.
SELECT length_bin, count(*)::BIGINT AS terms, count_if(status = 'Renewal')::BIGINT AS renewed, count_if(status = 'Renewal') / count(*) AS renewal_rate
FROM {{membership_terms}} t WHERE status IN ('Renewal', 'expired, with 3 months grace period') GROUP BY length_bin
