-- Membership length in months.
SELECT deal_id, membership_length_used, TRY_CAST(CASE WHEN contains(t, 'membership') THEN (CASE WHEN regexp_matches(tok, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)', 1) AS BIGINT) END) * 12 WHEN contains(t, 'months') THEN (CASE WHEN regexp_matches(tok, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)', 1) AS BIGINT) END) ELSE (CASE WHEN regexp_matches(t, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(t, '^\s*([+-]?\d+)', 1) AS BIGINT) END) END AS INTEGER) AS months FROM (
  SELECT deal_id, membership_length_used, t, split_part(t, ' ', 1) AS tok FROM (
    SELECT deal_id, membership_length_used, lower(coalesce(membership_length_used, 'no value')) AS t
    FROM {{length_sentinel_fallback}} s) u) v
