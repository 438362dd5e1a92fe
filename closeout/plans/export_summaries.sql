-- The December partner summary with its period.
WITH
-- @close_ctes
SELECT DATE '2024-12-01' AS period_start, region, model, platform, Event_Name, Partner, fraud, organic_fraud, clean, total, fraud_pct, organic_fraud_pct FROM rates
