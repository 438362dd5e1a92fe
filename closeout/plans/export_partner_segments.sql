-- User lists per partner, cell and segment.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, Partner, 'All' AS segment, AppsFlyer_ID, Event_Time, Fraud_Reason, Rejected_Reason_Value FROM users WHERE Partner IS NOT NULL
UNION ALL
SELECT region, model, platform, Event_Name, Partner, 'Fraud', AppsFlyer_ID, Event_Time, Fraud_Reason, Rejected_Reason_Value FROM users WHERE Partner IS NOT NULL AND Fraud_Reason IS NOT NULL
UNION ALL
SELECT region, model, platform, Event_Name, Partner, 'OrganicFraud', AppsFlyer_ID, Event_Time, Fraud_Reason, Rejected_Reason_Value FROM users WHERE Partner IS NOT NULL AND Rejected_Reason_Value = 'organic'
UNION ALL
SELECT region, model, platform, Event_Name, Partner, 'Clean', AppsFlyer_ID, Event_Time, Fraud_Reason, Rejected_Reason_Value FROM users WHERE Partner IS NOT NULL AND Fraud_Reason IS NULL
