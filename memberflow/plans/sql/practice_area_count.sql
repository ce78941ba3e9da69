-- Practice areas per deal.
SELECT deal_id, n AS practice_area_count, CASE WHEN n > 1 THEN 'Multiple' ELSE 'single' END AS practice_area_type FROM (
  SELECT deal_id, (area_1 IS NOT NULL)::INTEGER + (area_2 IS NOT NULL)::INTEGER + (area_3 IS NOT NULL)::INTEGER + (area_4 IS NOT NULL)::INTEGER + (area_5 IS NOT NULL)::INTEGER AS n FROM {{drop_footer_rows}} d) s
