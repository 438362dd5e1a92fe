-- Flags selected for the December report.
WITH
-- @close_ctes
SELECT region, platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Country_Code, Fraud_Reason, Rejected_Reason_Value, Detection_Date FROM flag_extract
