-- Funnel features with activity metrics.
SELECT f.*, coalesce(r.matched_count, 0.0) AS matched_count, coalesce(r.has_login, 0.0) AS has_login, coalesce(r.avg_attys_per_case, 0.0) AS avg_attys_per_case, coalesce(r.engaged_or_hired_count, 0.0) AS engaged_or_hired_count, coalesce(r.response_count, 0.0) AS response_count, coalesce(r.calendaring_count, 0.0) AS calendaring_count, coalesce(r.viewed_count, 0.0) AS viewed_count, coalesce(r.avg_response_hours, 0.0) AS avg_response_hours, coalesce(r.engaged_count, 0.0) AS engaged_count
FROM {{term_funnel_features}} f LEFT JOIN {{term_activity_rollup}} r ON f.deal_id = r.deal_id AND f.seq = r.seq
