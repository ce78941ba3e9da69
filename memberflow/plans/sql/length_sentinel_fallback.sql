-- Installments used for placeholder lengths.
SELECT deal_id, membership_length, installments, CASE WHEN membership_length IN ('Other (see Description)', 'Other (see Deal Notes)', 'no value') THEN installments ELSE membership_length END AS membership_length_used FROM {{drop_footer_rows}} d
