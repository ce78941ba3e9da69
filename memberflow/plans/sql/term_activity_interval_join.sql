-- Terms paired with in-range activity.
SELECT t.deal_id, t.seq, a.attorney_id, a.matched_at, a.export_file, a.matched_count, a.has_login, a.avg_attys_per_case, a.engaged_or_hired_count, a.response_count, a.calendaring_count, a.viewed_count, a.avg_response_hours, a.engaged_count
FROM {{term_funnel_features}} t JOIN {{clean_activity_metrics}} a
  ON t.account_id = a.account_id AND a.matched_at >= t.start_date AND a.matched_at <= t.end_date
