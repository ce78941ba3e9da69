-- Cleaned deals with months, before length binning.
SELECT *, TRY_CAST(CASE WHEN contains(t, 'membership') THEN (CASE WHEN regexp_matches(tok, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)', 1) AS BIGINT) END) * 12 WHEN contains(t, 'months') THEN (CASE WHEN regexp_matches(tok, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)', 1) AS BIGINT) END) ELSE (CASE WHEN regexp_matches(t, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(t, '^\s*([+-]?\d+)', 1) AS BIGINT) END) END AS INTEGER) AS months FROM (
  SELECT *, lower(coalesce(membership_length_used, 'no value')) AS t,
         split_part(lower(coalesce(membership_length_used, 'no value')), ' ', 1) AS tok
  FROM (SELECT *, CASE WHEN membership_length IN ('Other (see Description)', 'Other (see Deal Notes)', 'no value') THEN installments ELSE membership_length END AS membership_length_used, coalesce(membership_type, 'no value') AS mtype,
               coalesce(CASE WHEN regexp_matches(activated_raw, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(activated_raw, '%Y-%m-%d') END, CASE WHEN regexp_matches(activated_raw, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(activated_raw, '%m/%d/%Y') END, CASE WHEN regexp_matches(activated_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(activated_raw, '%Y-%m-%d %H:%M:%S') END) AS activated_at
        FROM {{waitlist_exclusion}} d WHERE ((deal_id IS NULL)::INTEGER + (account_id IS NULL)::INTEGER + (opportunity_id IS NULL)::INTEGER + (activated_raw IS NULL)::INTEGER + (membership_type IS NULL)::INTEGER + (membership_length IS NULL)::INTEGER + (area_1 IS NULL)::INTEGER) / 7.0 <= 0.15) a) b
WHERE TRY_CAST(CASE WHEN contains(t, 'membership') THEN (CASE WHEN regexp_matches(tok, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)', 1) AS BIGINT) END) * 12 WHEN contains(t, 'months') THEN (CASE WHEN regexp_matches(tok, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)', 1) AS BIGINT) END) ELSE (CASE WHEN regexp_matches(t, '^\s*[+-]?\d+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract(t, '^\s*([+-]?\d+)', 1) AS BIGINT) END) END AS INTEGER) IS NOT NULL
