-- Dropout mix per quarter.
SELECT quarter_period, dropout_stage, count(*)::BIGINT AS opportunities, count(*) / sum(count(*)) OVER (PARTITION BY quarter_period) AS share
FROM {{closed_opportunities}} c WHERE created_at IS NOT NULL GROUP BY quarter_period, dropout_stage
