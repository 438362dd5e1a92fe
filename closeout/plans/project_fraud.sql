-- Flag lines reduced to the seven report columns.
WITH
-- @close_ctes
SELECT platform, row_seq, AppsFlyer_ID, Attributed_Touch_Time, Install_Time, Fraud_Reason, Event_Name, Detection_Date, Rejected_Reason_Value FROM flag_lines
