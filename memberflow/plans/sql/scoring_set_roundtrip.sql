-- Scoring cohort.
SELECT deal_id, seq, account_id, start_date, end_date, status, len_1_2_years, len_2_3_years, len_3_5_years, stage_opportunity_created, stage_case_review_set, stage_case_review_completed, stage_enrollment_meeting_set, stage_deal, src_amrm_hand_off, src_appt_setter, src_auto_renewal, src_campaign, src_closer_initiated, src_corp_email_lead, src_early_renewal, src_financing_lead, src_hotlead_calendly, src_hotlead_lmwebform, src_hotlead_linkedin_lgf, src_hotlead_email, src_hotlead_other, src_hotlead_phone, src_hot_transfer, src_mm_referral, src_newsletter_lead, src_renewal, src_refer_a_colleague, src_revived_hotlead, src_save, src_self_gen, src_social_media_engagement, src_upgrade, matched_count, has_login, avg_attys_per_case, engaged_or_hired_count, response_count, calendaring_count FROM {{feature_table_build}} f WHERE cohort = 'scoring'
