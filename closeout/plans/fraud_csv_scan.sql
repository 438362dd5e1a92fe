-- Both exports as one flag table with null tokens cleared.
WITH
-- @close_ctes
SELECT platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Install_Time, Attributed_Touch_Time, Country_Code, Fraud_Reason, Rejected_Reason, Rejected_Reason_Value, Detection_Date FROM flag_lines
