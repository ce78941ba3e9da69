-- Renewal rate per lead source.
WITH f AS (SELECT * FROM {{term_funnel_features}} t WHERE status IN ('Renewal', 'expired, with 3 months grace period'))
SELECT lead_source, terms_with_source, renewed, CASE WHEN terms_with_source > 0 THEN renewed / terms_with_source END AS renewal_rate FROM (
SELECT 'AMRM Hand-off' AS lead_source, count_if(src_amrm_hand_off > 0)::BIGINT AS terms_with_source, count_if(src_amrm_hand_off > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'APPT. SETTER' AS lead_source, count_if(src_appt_setter > 0)::BIGINT AS terms_with_source, count_if(src_appt_setter > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'AUTO RENEWAL' AS lead_source, count_if(src_auto_renewal > 0)::BIGINT AS terms_with_source, count_if(src_auto_renewal > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'CAMPAIGN' AS lead_source, count_if(src_campaign > 0)::BIGINT AS terms_with_source, count_if(src_campaign > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Closer Initiated' AS lead_source, count_if(src_closer_initiated > 0)::BIGINT AS terms_with_source, count_if(src_closer_initiated > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Corp Email Lead' AS lead_source, count_if(src_corp_email_lead > 0)::BIGINT AS terms_with_source, count_if(src_corp_email_lead > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'EARLY RENEWAL' AS lead_source, count_if(src_early_renewal > 0)::BIGINT AS terms_with_source, count_if(src_early_renewal > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'FINANCING LEAD' AS lead_source, count_if(src_financing_lead > 0)::BIGINT AS terms_with_source, count_if(src_financing_lead > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'HOTLEAD-Calendly' AS lead_source, count_if(src_hotlead_calendly > 0)::BIGINT AS terms_with_source, count_if(src_hotlead_calendly > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'HOTLEAD-LMWebForm' AS lead_source, count_if(src_hotlead_lmwebform > 0)::BIGINT AS terms_with_source, count_if(src_hotlead_lmwebform > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'HOTLEAD-LinkedIn-LGF' AS lead_source, count_if(src_hotlead_linkedin_lgf > 0)::BIGINT AS terms_with_source, count_if(src_hotlead_linkedin_lgf > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'HOTLEAD-email' AS lead_source, count_if(src_hotlead_email > 0)::BIGINT AS terms_with_source, count_if(src_hotlead_email > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'HOTLEAD-other' AS lead_source, count_if(src_hotlead_other > 0)::BIGINT AS terms_with_source, count_if(src_hotlead_other > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'HOTLEAD-phone' AS lead_source, count_if(src_hotlead_phone > 0)::BIGINT AS terms_with_source, count_if(src_hotlead_phone > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Hot Transfer' AS lead_source, count_if(src_hot_transfer > 0)::BIGINT AS terms_with_source, count_if(src_hot_transfer > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'MM REFERRAL' AS lead_source, count_if(src_mm_referral > 0)::BIGINT AS terms_with_source, count_if(src_mm_referral > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Newsletter Lead' AS lead_source, count_if(src_newsletter_lead > 0)::BIGINT AS terms_with_source, count_if(src_newsletter_lead > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'RENEWAL' AS lead_source, count_if(src_renewal > 0)::BIGINT AS terms_with_source, count_if(src_renewal > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Refer a Colleague' AS lead_source, count_if(src_refer_a_colleague > 0)::BIGINT AS terms_with_source, count_if(src_refer_a_colleague > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Revived Hotlead' AS lead_source, count_if(src_revived_hotlead > 0)::BIGINT AS terms_with_source, count_if(src_revived_hotlead > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'SAVE' AS lead_source, count_if(src_save > 0)::BIGINT AS terms_with_source, count_if(src_save > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'SELF GEN' AS lead_source, count_if(src_self_gen > 0)::BIGINT AS terms_with_source, count_if(src_self_gen > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'Social Media Engagement' AS lead_source, count_if(src_social_media_engagement > 0)::BIGINT AS terms_with_source, count_if(src_social_media_engagement > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f
UNION ALL
SELECT 'UPGRADE' AS lead_source, count_if(src_upgrade > 0)::BIGINT AS terms_with_source, count_if(src_upgrade > 0 AND status = 'Renewal')::BIGINT AS renewed FROM f) s
