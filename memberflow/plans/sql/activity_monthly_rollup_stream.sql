-- Monthly activity per account (batch equivalent of the stream).
SELECT account_id, date_trunc('month', matched_at)::DATE AS month, count(*)::BIGINT AS rows, sum(matched_count) AS matched_count, sum(response_count) AS response_count
FROM {{clean_activity_metrics}} c WHERE account_id IS NOT NULL AND matched_at IS NOT NULL GROUP BY ALL
