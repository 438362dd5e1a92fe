-- The December partner summary.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, Partner, fraud, organic_fraud, clean, total, fraud_pct, organic_fraud_pct FROM rates
