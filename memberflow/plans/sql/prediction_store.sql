-- Stored stand-in predictions.
SELECT deal_id, seq, label, (has_login > 0.5)::INTEGER AS prediction FROM {{feature_table_build}} f WHERE cohort = 'training'
