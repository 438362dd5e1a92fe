-- At most 10,000 selected flag lines per region and platform.
WITH
-- @close_ctes
SELECT region, platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Country_Code, Fraud_Reason, Rejected_Reason_Value, Detection_Date FROM (
    SELECT *, row_number() OVER (PARTITION BY region, platform ORDER BY row_seq) AS rn FROM flag_extract)
WHERE rn <= 10000
