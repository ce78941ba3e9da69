-- Per-term activity metrics (batch equivalent of the stream).
SELECT deal_id, seq, matched_count, has_login, avg_attys_per_case, engaged_or_hired_count, response_count, calendaring_count, viewed_count, avg_response_hours, engaged_count FROM {{term_activity_features}} f
