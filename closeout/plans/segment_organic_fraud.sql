-- First converters whose flag marks the conversion organic.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, Partner, AppsFlyer_ID, Event_Time, Fraud_Reason, Rejected_Reason_Value FROM users WHERE Partner IS NOT NULL AND Rejected_Reason_Value = 'organic'
