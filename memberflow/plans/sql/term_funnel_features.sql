-- Funnel and length features per term.
WITH t AS {{membership_terms}}, c AS {{opportunity_category_counts}},
base AS (SELECT * FROM t WHERE account_id IN (SELECT account_id FROM c)),
p AS (SELECT b.deal_id, b.seq, c.* FROM base b JOIN c ON b.account_id = c.account_id AND c.created_at >= b.start_date AND c.created_at <= b.end_date),
a AS (SELECT deal_id, seq, sum(oppty_count)::BIGINT AS oppty_count,
       sum(src_amrm_hand_off)::BIGINT AS src_amrm_hand_off,
       sum(src_appt_setter)::BIGINT AS src_appt_setter,
       sum(src_auto_renewal)::BIGINT AS src_auto_renewal,
       sum(src_campaign)::BIGINT AS src_campaign,
       sum(src_closer_initiated)::BIGINT AS src_closer_initiated,
       sum(src_corp_email_lead)::BIGINT AS src_corp_email_lead,
       sum(src_early_renewal)::BIGINT AS src_early_renewal,
       sum(src_financing_lead)::BIGINT AS src_financing_lead,
       sum(src_hotlead_calendly)::BIGINT AS src_hotlead_calendly,
       sum(src_hotlead_lmwebform)::BIGINT AS src_hotlead_lmwebform,
       sum(src_hotlead_linkedin_lgf)::BIGINT AS src_hotlead_linkedin_lgf,
       sum(src_hotlead_email)::BIGINT AS src_hotlead_email,
       sum(src_hotlead_other)::BIGINT AS src_hotlead_other,
       sum(src_hotlead_phone)::BIGINT AS src_hotlead_phone,
       sum(src_hot_transfer)::BIGINT AS src_hot_transfer,
       sum(src_mm_referral)::BIGINT AS src_mm_referral,
       sum(src_newsletter_lead)::BIGINT AS src_newsletter_lead,
       sum(src_renewal)::BIGINT AS src_renewal,
       sum(src_refer_a_colleague)::BIGINT AS src_refer_a_colleague,
       sum(src_revived_hotlead)::BIGINT AS src_revived_hotlead,
       sum(src_save)::BIGINT AS src_save,
       sum(src_self_gen)::BIGINT AS src_self_gen,
       sum(src_social_media_engagement)::BIGINT AS src_social_media_engagement,
       sum(src_upgrade)::BIGINT AS src_upgrade,
       sum(stage_opportunity_created)::BIGINT AS stage_opportunity_created,
       sum(stage_case_review_set)::BIGINT AS stage_case_review_set,
       sum(stage_case_review_completed)::BIGINT AS stage_case_review_completed,
       sum(stage_enrollment_meeting_set)::BIGINT AS stage_enrollment_meeting_set,
       sum(stage_deal)::BIGINT AS stage_deal, count(DISTINCT created_at) AS n_times FROM p GROUP BY deal_id, seq)
SELECT b.deal_id, b.seq, b.account_id, b.start_date, b.end_date, b.status,
       coalesce(a.oppty_count, 0)::BIGINT AS oppty_count,
       coalesce(a.src_amrm_hand_off, 0)::BIGINT AS src_amrm_hand_off,
       coalesce(a.src_appt_setter, 0)::BIGINT AS src_appt_setter,
       coalesce(a.src_auto_renewal, 0)::BIGINT AS src_auto_renewal,
       coalesce(a.src_campaign, 0)::BIGINT AS src_campaign,
       coalesce(a.src_closer_initiated, 0)::BIGINT AS src_closer_initiated,
       coalesce(a.src_corp_email_lead, 0)::BIGINT AS src_corp_email_lead,
       coalesce(a.src_early_renewal, 0)::BIGINT AS src_early_renewal,
       coalesce(a.src_financing_lead, 0)::BIGINT AS src_financing_lead,
       coalesce(a.src_hotlead_calendly, 0)::BIGINT AS src_hotlead_calendly,
       coalesce(a.src_hotlead_lmwebform, 0)::BIGINT AS src_hotlead_lmwebform,
       coalesce(a.src_hotlead_linkedin_lgf, 0)::BIGINT AS src_hotlead_linkedin_lgf,
       coalesce(a.src_hotlead_email, 0)::BIGINT AS src_hotlead_email,
       coalesce(a.src_hotlead_other, 0)::BIGINT AS src_hotlead_other,
       coalesce(a.src_hotlead_phone, 0)::BIGINT AS src_hotlead_phone,
       coalesce(a.src_hot_transfer, 0)::BIGINT AS src_hot_transfer,
       coalesce(a.src_mm_referral, 0)::BIGINT AS src_mm_referral,
       coalesce(a.src_newsletter_lead, 0)::BIGINT AS src_newsletter_lead,
       coalesce(a.src_renewal, 0)::BIGINT AS src_renewal,
       coalesce(a.src_refer_a_colleague, 0)::BIGINT AS src_refer_a_colleague,
       coalesce(a.src_revived_hotlead, 0)::BIGINT AS src_revived_hotlead,
       coalesce(a.src_save, 0)::BIGINT AS src_save,
       coalesce(a.src_self_gen, 0)::BIGINT AS src_self_gen,
       coalesce(a.src_social_media_engagement, 0)::BIGINT AS src_social_media_engagement,
       coalesce(a.src_upgrade, 0)::BIGINT AS src_upgrade,
       coalesce(a.stage_opportunity_created, 0)::BIGINT AS stage_opportunity_created,
       coalesce(a.stage_case_review_set, 0)::BIGINT AS stage_case_review_set,
       coalesce(a.stage_case_review_completed, 0)::BIGINT AS stage_case_review_completed,
       coalesce(a.stage_enrollment_meeting_set, 0)::BIGINT AS stage_enrollment_meeting_set,
       coalesce(a.stage_deal, 0)::BIGINT AS stage_deal,
       (CASE WHEN b.length_bin = 'Less than 1 year' THEN coalesce(a.n_times, 0) ELSE 0 END)::BIGINT AS len_less_than_1_year,
       (CASE WHEN b.length_bin = '1-2 years' THEN coalesce(a.n_times, 0) ELSE 0 END)::BIGINT AS len_1_2_years,
       (CASE WHEN b.length_bin = '2-3 years' THEN coalesce(a.n_times, 0) ELSE 0 END)::BIGINT AS len_2_3_years,
       (CASE WHEN b.length_bin = '3-5 years' THEN coalesce(a.n_times, 0) ELSE 0 END)::BIGINT AS len_3_5_years
FROM base b LEFT JOIN a ON a.deal_id = b.deal_id AND a.seq = b.seq
