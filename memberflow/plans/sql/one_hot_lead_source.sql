-- Lead source indicators.
SELECT opportunity_id, (lead_source = 'AMRM Hand-off')::INTEGER AS src_amrm_hand_off, (lead_source = 'APPT. SETTER')::INTEGER AS src_appt_setter, (lead_source = 'AUTO RENEWAL')::INTEGER AS src_auto_renewal, (lead_source = 'CAMPAIGN')::INTEGER AS src_campaign, (lead_source = 'Closer Initiated')::INTEGER AS src_closer_initiated, (lead_source = 'Corp Email Lead')::INTEGER AS src_corp_email_lead, (lead_source = 'EARLY RENEWAL')::INTEGER AS src_early_renewal, (lead_source = 'FINANCING LEAD')::INTEGER AS src_financing_lead, (lead_source = 'HOTLEAD-Calendly')::INTEGER AS src_hotlead_calendly, (lead_source = 'HOTLEAD-LMWebForm')::INTEGER AS src_hotlead_lmwebform, (lead_source = 'HOTLEAD-LinkedIn-LGF')::INTEGER AS src_hotlead_linkedin_lgf, (lead_source = 'HOTLEAD-email')::INTEGER AS src_hotlead_email, (lead_source = 'HOTLEAD-other')::INTEGER AS src_hotlead_other, (lead_source = 'HOTLEAD-phone')::INTEGER AS src_hotlead_phone, (lead_source = 'Hot Transfer')::INTEGER AS src_hot_transfer, (lead_source = 'MM REFERRAL')::INTEGER AS src_mm_referral, (lead_source = 'Newsletter Lead')::INTEGER AS src_newsletter_lead, (lead_source = 'RENEWAL')::INTEGER AS src_renewal, (lead_source = 'Refer a Colleague')::INTEGER AS src_refer_a_colleague, (lead_source = 'Revived Hotlead')::INTEGER AS src_revived_hotlead, (lead_source = 'SAVE')::INTEGER AS src_save, (lead_source = 'SELF GEN')::INTEGER AS src_self_gen, (lead_source = 'Social Media Engagement')::INTEGER AS src_social_media_engagement, (lead_source = 'UPGRADE')::INTEGER AS src_upgrade FROM {{closed_opportunities}} c
