-- Activity rollup per term.
SELECT deal_id, seq, sum(matched_count) AS matched_count, sum(has_login) AS has_login, avg(avg_attys_per_case) AS avg_attys_per_case, sum(engaged_or_hired_count) AS engaged_or_hired_count, sum(response_count) AS response_count, sum(calendaring_count) AS calendaring_count, sum(viewed_count) AS viewed_count, avg(avg_response_hours) AS avg_response_hours, sum(engaged_count) AS engaged_count FROM {{term_activity_interval_join}} p GROUP BY deal_id, seq
