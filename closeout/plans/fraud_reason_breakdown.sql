-- Fraudulent first converters per cell, listed partner and fraud reason.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, Partner, Fraud_Reason, CAST(count(*) AS BIGINT) AS users
FROM users
WHERE Partner IS NOT NULL AND Fraud_Reason IS NOT NULL
GROUP BY ALL
