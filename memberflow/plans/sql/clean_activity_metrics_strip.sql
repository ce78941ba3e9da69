-- Activity metrics with non-word characters deleted.
SELECT account_id, attorney_id, matched_at, export_file, exported_at,
       CASE WHEN matched_count IS NULL THEN 0 WHEN regexp_matches(regexp_replace(matched_count, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(matched_count, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS matched_count,
       CASE WHEN has_login IS NULL THEN 0 WHEN regexp_matches(regexp_replace(has_login, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(has_login, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS has_login,
       CASE WHEN avg_attys_per_case IS NULL THEN 0 WHEN regexp_matches(regexp_replace(avg_attys_per_case, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(avg_attys_per_case, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS avg_attys_per_case,
       CASE WHEN engaged_or_hired_count IS NULL THEN 0 WHEN regexp_matches(regexp_replace(engaged_or_hired_count, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(engaged_or_hired_count, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS engaged_or_hired_count,
       CASE WHEN response_count IS NULL THEN 0 WHEN regexp_matches(regexp_replace(response_count, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(response_count, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS response_count,
       CASE WHEN calendaring_count IS NULL THEN 0 WHEN regexp_matches(regexp_replace(calendaring_count, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(calendaring_count, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS calendaring_count,
       CASE WHEN viewed_count IS NULL THEN 0 WHEN regexp_matches(regexp_replace(viewed_count, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(viewed_count, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS viewed_count,
       CASE WHEN avg_response_hours IS NULL THEN 0 WHEN regexp_matches(regexp_replace(avg_response_hours, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(avg_response_hours, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS avg_response_hours,
       CASE WHEN engaged_count IS NULL THEN 0 WHEN regexp_matches(regexp_replace(engaged_count, '[^0-9A-Za-z_]', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(engaged_count, '[^0-9A-Za-z_]', '', 'g') AS BIGINT) ELSE error('non-integer metric') END AS engaged_count
FROM {{activity_exports_union}} u
