-- Category counts per account and creation time.
SELECT account_id, created_at, count(*)::BIGINT AS oppty_count,
       count_if(lead_source = 'AMRM Hand-off')::BIGINT AS src_amrm_hand_off,
       count_if(lead_source = 'APPT. SETTER')::BIGINT AS src_appt_setter,
       count_if(lead_source = 'AUTO RENEWAL')::BIGINT AS src_auto_renewal,
       count_if(lead_source = 'CAMPAIGN')::BIGINT AS src_campaign,
       count_if(lead_source = 'Closer Initiated')::BIGINT AS src_closer_initiated,
       count_if(lead_source = 'Corp Email Lead')::BIGINT AS src_corp_email_lead,
       count_if(lead_source = 'EARLY RENEWAL')::BIGINT AS src_early_renewal,
       count_if(lead_source = 'FINANCING LEAD')::BIGINT AS src_financing_lead,
       count_if(lead_source = 'HOTLEAD-Calendly')::BIGINT AS src_hotlead_calendly,
       count_if(lead_source = 'HOTLEAD-LMWebForm')::BIGINT AS src_hotlead_lmwebform,
       count_if(lead_source = 'HOTLEAD-LinkedIn-LGF')::BIGINT AS src_hotlead_linkedin_lgf,
       count_if(lead_source = 'HOTLEAD-email')::BIGINT AS src_hotlead_email,
       count_if(lead_source = 'HOTLEAD-other')::BIGINT AS src_hotlead_other,
       count_if(lead_source = 'HOTLEAD-phone')::BIGINT AS src_hotlead_phone,
       count_if(lead_source = 'Hot Transfer')::BIGINT AS src_hot_transfer,
       count_if(lead_source = 'MM REFERRAL')::BIGINT AS src_mm_referral,
       count_if(lead_source = 'Newsletter Lead')::BIGINT AS src_newsletter_lead,
       count_if(lead_source = 'RENEWAL')::BIGINT AS src_renewal,
       count_if(lead_source = 'Refer a Colleague')::BIGINT AS src_refer_a_colleague,
       count_if(lead_source = 'Revived Hotlead')::BIGINT AS src_revived_hotlead,
       count_if(lead_source = 'SAVE')::BIGINT AS src_save,
       count_if(lead_source = 'SELF GEN')::BIGINT AS src_self_gen,
       count_if(lead_source = 'Social Media Engagement')::BIGINT AS src_social_media_engagement,
       count_if(lead_source = 'UPGRADE')::BIGINT AS src_upgrade,
       count_if(dropout_stage = 'Opportunity Created')::BIGINT AS stage_opportunity_created,
       count_if(dropout_stage = 'Case Review Set')::BIGINT AS stage_case_review_set,
       count_if(dropout_stage = 'Case Review Completed')::BIGINT AS stage_case_review_completed,
       count_if(dropout_stage = 'Enrollment Meeting Set')::BIGINT AS stage_enrollment_meeting_set,
       count_if(dropout_stage = 'Deal')::BIGINT AS stage_deal
FROM {{closed_opportunities}} c WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY account_id, created_at
