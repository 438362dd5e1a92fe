-- First flag line per user, region, platform and event.
WITH
-- @close_ctes
SELECT region, platform, Event_Name, AppsFlyer_ID, row_seq, Fraud_Reason, Rejected_Reason_Value, Detection_Date FROM first_fl
