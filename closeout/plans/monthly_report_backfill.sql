-- Partner summaries of every calendar month with events.
WITH
-- @backfill_ctes
SELECT period_start, region, model, platform, Event_Name, Partner, fraud, organic_fraud, clean, total,
       fraud_pct, organic_fraud_pct
FROM rates
