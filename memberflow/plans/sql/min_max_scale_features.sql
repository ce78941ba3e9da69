-- Min-max scaled features.
SELECT deal_id, seq,
       CASE WHEN max(len_1_2_years) OVER () = min(len_1_2_years) OVER () THEN 0.0 ELSE (len_1_2_years - min(len_1_2_years) OVER ()) / (max(len_1_2_years) OVER () - min(len_1_2_years) OVER ()) END AS len_1_2_years,
       CASE WHEN max(len_2_3_years) OVER () = min(len_2_3_years) OVER () THEN 0.0 ELSE (len_2_3_years - min(len_2_3_years) OVER ()) / (max(len_2_3_years) OVER () - min(len_2_3_years) OVER ()) END AS len_2_3_years,
       CASE WHEN max(len_3_5_years) OVER () = min(len_3_5_years) OVER () THEN 0.0 ELSE (len_3_5_years - min(len_3_5_years) OVER ()) / (max(len_3_5_years) OVER () - min(len_3_5_years) OVER ()) END AS len_3_5_years,
       CASE WHEN max(stage_opportunity_created) OVER () = min(stage_opportunity_created) OVER () THEN 0.0 ELSE (stage_opportunity_created - min(stage_opportunity_created) OVER ()) / (max(stage_opportunity_created) OVER () - min(stage_opportunity_created) OVER ()) END AS stage_opportunity_created,
       CASE WHEN max(stage_case_review_set) OVER () = min(stage_case_review_set) OVER () THEN 0.0 ELSE (stage_case_review_set - min(stage_case_review_set) OVER ()) / (max(stage_case_review_set) OVER () - min(stage_case_review_set) OVER ()) END AS stage_case_review_set,
       CASE WHEN max(stage_case_review_completed) OVER () = min(stage_case_review_completed) OVER () THEN 0.0 ELSE (stage_case_review_completed - min(stage_case_review_completed) OVER ()) / (max(stage_case_review_completed) OVER () - min(stage_case_review_completed) OVER ()) END AS stage_case_review_completed,
       CASE WHEN max(stage_enrollment_meeting_set) OVER () = min(stage_enrollment_meeting_set) OVER () THEN 0.0 ELSE (stage_enrollment_meeting_set - min(stage_enrollment_meeting_set) OVER ()) / (max(stage_enrollment_meeting_set) OVER () - min(stage_enrollment_meeting_set) OVER ()) END AS stage_enrollment_meeting_set,
       CASE WHEN max(stage_deal) OVER () = min(stage_deal) OVER () THEN 0.0 ELSE (stage_deal - min(stage_deal) OVER ()) / (max(stage_deal) OVER () - min(stage_deal) OVER ()) END AS stage_deal,
       CASE WHEN max(src_amrm_hand_off) OVER () = min(src_amrm_hand_off) OVER () THEN 0.0 ELSE (src_amrm_hand_off - min(src_amrm_hand_off) OVER ()) / (max(src_amrm_hand_off) OVER () - min(src_amrm_hand_off) OVER ()) END AS src_amrm_hand_off,
       CASE WHEN max(src_appt_setter) OVER () = min(src_appt_setter) OVER () THEN 0.0 ELSE (src_appt_setter - min(src_appt_setter) OVER ()) / (max(src_appt_setter) OVER () - min(src_appt_setter) OVER ()) END AS src_appt_setter,
       CASE WHEN max(src_auto_renewal) OVER () = min(src_auto_renewal) OVER () THEN 0.0 ELSE (src_auto_renewal - min(src_auto_renewal) OVER ()) / (max(src_auto_renewal) OVER () - min(src_auto_renewal) OVER ()) END AS src_auto_renewal,
       CASE WHEN max(src_campaign) OVER () = min(src_campaign) OVER () THEN 0.0 ELSE (src_campaign - min(src_campaign) OVER ()) / (max(src_campaign) OVER () - min(src_campaign) OVER ()) END AS src_campaign,
       CASE WHEN max(src_closer_initiated) OVER () = min(src_closer_initiated) OVER () THEN 0.0 ELSE (src_closer_initiated - min(src_closer_initiated) OVER ()) / (max(src_closer_initiated) OVER () - min(src_closer_initiated) OVER ()) END AS src_closer_initiated,
       CASE WHEN max(src_corp_email_lead) OVER () = min(src_corp_email_lead) OVER () THEN 0.0 ELSE (src_corp_email_lead - min(src_corp_email_lead) OVER ()) / (max(src_corp_email_lead) OVER () - min(src_corp_email_lead) OVER ()) END AS src_corp_email_lead,
       CASE WHEN max(src_early_renewal) OVER () = min(src_early_renewal) OVER () THEN 0.0 ELSE (src_early_renewal - min(src_early_renewal) OVER ()) / (max(src_early_renewal) OVER () - min(src_early_renewal) OVER ()) END AS src_early_renewal,
       CASE WHEN max(src_financing_lead) OVER () = min(src_financing_lead) OVER () THEN 0.0 ELSE (src_financing_lead - min(src_financing_lead) OVER ()) / (max(src_financing_lead) OVER () - min(src_financing_lead) OVER ()) END AS src_financing_lead,
       CASE WHEN max(src_hotlead_calendly) OVER () = min(src_hotlead_calendly) OVER () THEN 0.0 ELSE (src_hotlead_calendly - min(src_hotlead_calendly) OVER ()) / (max(src_hotlead_calendly) OVER () - min(src_hotlead_calendly) OVER ()) END AS src_hotlead_calendly,
       CASE WHEN max(src_hotlead_lmwebform) OVER () = min(src_hotlead_lmwebform) OVER () THEN 0.0 ELSE (src_hotlead_lmwebform - min(src_hotlead_lmwebform) OVER ()) / (max(src_hotlead_lmwebform) OVER () - min(src_hotlead_lmwebform) OVER ()) END AS src_hotlead_lmwebform,
       CASE WHEN max(src_hotlead_linkedin_lgf) OVER () = min(src_hotlead_linkedin_lgf) OVER () THEN 0.0 ELSE (src_hotlead_linkedin_lgf - min(src_hotlead_linkedin_lgf) OVER ()) / (max(src_hotlead_linkedin_lgf) OVER () - min(src_hotlead_linkedin_lgf) OVER ()) END AS src_hotlead_linkedin_lgf,
       CASE WHEN max(src_hotlead_email) OVER () = min(src_hotlead_email) OVER () THEN 0.0 ELSE (src_hotlead_email - min(src_hotlead_email) OVER ()) / (max(src_hotlead_email) OVER () - min(src_hotlead_email) OVER ()) END AS src_hotlead_email,
       CASE WHEN max(src_hotlead_other) OVER () = min(src_hotlead_other) OVER () THEN 0.0 ELSE (src_hotlead_other - min(src_hotlead_other) OVER ()) / (max(src_hotlead_other) OVER () - min(src_hotlead_other) OVER ()) END AS src_hotlead_other,
       CASE WHEN max(src_hotlead_phone) OVER () = min(src_hotlead_phone) OVER () THEN 0.0 ELSE (src_hotlead_phone - min(src_hotlead_phone) OVER ()) / (max(src_hotlead_phone) OVER () - min(src_hotlead_phone) OVER ()) END AS src_hotlead_phone,
       CASE WHEN max(src_hot_transfer) OVER () = min(src_hot_transfer) OVER () THEN 0.0 ELSE (src_hot_transfer - min(src_hot_transfer) OVER ()) / (max(src_hot_transfer) OVER () - min(src_hot_transfer) OVER ()) END AS src_hot_transfer,
       CASE WHEN max(src_mm_referral) OVER () = min(src_mm_referral) OVER () THEN 0.0 ELSE (src_mm_referral - min(src_mm_referral) OVER ()) / (max(src_mm_referral) OVER () - min(src_mm_referral) OVER ()) END AS src_mm_referral,
       CASE WHEN max(src_newsletter_lead) OVER () = min(src_newsletter_lead) OVER () THEN 0.0 ELSE (src_newsletter_lead - min(src_newsletter_lead) OVER ()) / (max(src_newsletter_lead) OVER () - min(src_newsletter_lead) OVER ()) END AS src_newsletter_lead,
       CASE WHEN max(src_renewal) OVER () = min(src_renewal) OVER () THEN 0.0 ELSE (src_renewal - min(src_renewal) OVER ()) / (max(src_renewal) OVER () - min(src_renewal) OVER ()) END AS src_renewal,
       CASE WHEN max(src_refer_a_colleague) OVER () = min(src_refer_a_colleague) OVER () THEN 0.0 ELSE (src_refer_a_colleague - min(src_refer_a_colleague) OVER ()) / (max(src_refer_a_colleague) OVER () - min(src_refer_a_colleague) OVER ()) END AS src_refer_a_colleague,
       CASE WHEN max(src_revived_hotlead) OVER () = min(src_revived_hotlead) OVER () THEN 0.0 ELSE (src_revived_hotlead - min(src_revived_hotlead) OVER ()) / (max(src_revived_hotlead) OVER () - min(src_revived_hotlead) OVER ()) END AS src_revived_hotlead,
       CASE WHEN max(src_save) OVER () = min(src_save) OVER () THEN 0.0 ELSE (src_save - min(src_save) OVER ()) / (max(src_save) OVER () - min(src_save) OVER ()) END AS src_save,
       CASE WHEN max(src_self_gen) OVER () = min(src_self_gen) OVER () THEN 0.0 ELSE (src_self_gen - min(src_self_gen) OVER ()) / (max(src_self_gen) OVER () - min(src_self_gen) OVER ()) END AS src_self_gen,
       CASE WHEN max(src_social_media_engagement) OVER () = min(src_social_media_engagement) OVER () THEN 0.0 ELSE (src_social_media_engagement - min(src_social_media_engagement) OVER ()) / (max(src_social_media_engagement) OVER () - min(src_social_media_engagement) OVER ()) END AS src_social_media_engagement,
       CASE WHEN max(src_upgrade) OVER () = min(src_upgrade) OVER () THEN 0.0 ELSE (src_upgrade - min(src_upgrade) OVER ()) / (max(src_upgrade) OVER () - min(src_upgrade) OVER ()) END AS src_upgrade,
       CASE WHEN max(matched_count) OVER () = min(matched_count) OVER () THEN 0.0 ELSE (matched_count - min(matched_count) OVER ()) / (max(matched_count) OVER () - min(matched_count) OVER ()) END AS matched_count,
       CASE WHEN max(has_login) OVER () = min(has_login) OVER () THEN 0.0 ELSE (has_login - min(has_login) OVER ()) / (max(has_login) OVER () - min(has_login) OVER ()) END AS has_login,
       CASE WHEN max(avg_attys_per_case) OVER () = min(avg_attys_per_case) OVER () THEN 0.0 ELSE (avg_attys_per_case - min(avg_attys_per_case) OVER ()) / (max(avg_attys_per_case) OVER () - min(avg_attys_per_case) OVER ()) END AS avg_attys_per_case,
       CASE WHEN max(engaged_or_hired_count) OVER () = min(engaged_or_hired_count) OVER () THEN 0.0 ELSE (engaged_or_hired_count - min(engaged_or_hired_count) OVER ()) / (max(engaged_or_hired_count) OVER () - min(engaged_or_hired_count) OVER ()) END AS engaged_or_hired_count,
       CASE WHEN max(response_count) OVER () = min(response_count) OVER () THEN 0.0 ELSE (response_count - min(response_count) OVER ()) / (max(response_count) OVER () - min(response_count) OVER ()) END AS response_count,
       CASE WHEN max(calendaring_count) OVER () = min(calendaring_count) OVER () THEN 0.0 ELSE (calendaring_count - min(calendaring_count) OVER ()) / (max(calendaring_count) OVER () - min(calendaring_count) OVER ()) END AS calendaring_count
FROM {{term_activity_features}} f
