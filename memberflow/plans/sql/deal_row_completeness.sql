-- Nearly complete deals with their missing share.
SELECT deal_id, account_id, missing_share FROM (
  SELECT *, ((deal_id IS NULL)::INTEGER + (account_id IS NULL)::INTEGER + (opportunity_id IS NULL)::INTEGER + (activated_raw IS NULL)::INTEGER + (membership_type IS NULL)::INTEGER + (membership_length IS NULL)::INTEGER + (area_1 IS NULL)::INTEGER) / 7.0 AS missing_share FROM {{waitlist_exclusion}} d
) s WHERE missing_share <= 0.15
