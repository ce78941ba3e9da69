-- Masked term and count pairs.
SELECT deal_id, seq, created_at, in_range,
       CASE WHEN in_range THEN oppty_count END AS oppty_count,
       CASE WHEN in_range THEN src_amrm_hand_off END AS src_amrm_hand_off,
       CASE WHEN in_range THEN src_appt_setter END AS src_appt_setter,
       CASE WHEN in_range THEN src_auto_renewal END AS src_auto_renewal,
       CASE WHEN in_range THEN src_campaign END AS src_campaign,
       CASE WHEN in_range THEN src_closer_initiated END AS src_closer_initiated,
       CASE WHEN in_range THEN src_corp_email_lead END AS src_corp_email_lead,
       CASE WHEN in_range THEN src_early_renewal END AS src_early_renewal,
       CASE WHEN in_range THEN src_financing_lead END AS src_financing_lead,
       CASE WHEN in_range THEN src_hotlead_calendly END AS src_hotlead_calendly,
       CASE WHEN in_range THEN src_hotlead_lmwebform END AS src_hotlead_lmwebform,
       CASE WHEN in_range THEN src_hotlead_linkedin_lgf END AS src_hotlead_linkedin_lgf,
       CASE WHEN in_range THEN src_hotlead_email END AS src_hotlead_email,
       CASE WHEN in_range THEN src_hotlead_other END AS src_hotlead_other,
       CASE WHEN in_range THEN src_hotlead_phone END AS src_hotlead_phone,
       CASE WHEN in_range THEN src_hot_transfer END AS src_hot_transfer,
       CASE WHEN in_range THEN src_mm_referral END AS src_mm_referral,
       CASE WHEN in_range THEN src_newsletter_lead END AS src_newsletter_lead,
       CASE WHEN in_range THEN src_renewal END AS src_renewal,
       CASE WHEN in_range THEN src_refer_a_colleague END AS src_refer_a_colleague,
       CASE WHEN in_range THEN src_revived_hotlead END AS src_revived_hotlead,
       CASE WHEN in_range THEN src_save END AS src_save,
       CASE WHEN in_range THEN src_self_gen END AS src_self_gen,
       CASE WHEN in_range THEN src_social_media_engagement END AS src_social_media_engagement,
       CASE WHEN in_range THEN src_upgrade END AS src_upgrade,
       CASE WHEN in_range THEN stage_opportunity_created END AS stage_opportunity_created,
       CASE WHEN in_range THEN stage_case_review_set END AS stage_case_review_set,
       CASE WHEN in_range THEN stage_case_review_completed END AS stage_case_review_completed,
       CASE WHEN in_range THEN stage_enrollment_meeting_set END AS stage_enrollment_meeting_set,
       CASE WHEN in_range THEN stage_deal END AS stage_deal
FROM (SELECT t.deal_id, t.seq, c.*, coalesce(c.created_at >= t.start_date AND c.created_at <= t.end_date, false) AS in_range
      FROM {{membership_terms}} t JOIN {{opportunity_category_counts}} c ON t.account_id = c.account_id) s
