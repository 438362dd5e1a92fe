-- Null-like text per export, used column and token.
WITH raw AS (
    SELECT 'Android' AS platform, AppsFlyer_ID, Event_Name, Event_Time, Install_Time, Attributed_Touch_Time, Country_Code, Fraud_Reason, Rejected_Reason_Value, Detection_Date FROM fraud_inapps_android
    UNION ALL
    SELECT 'iOS' AS platform, AppsFlyer_ID, Event_Name, Event_Time, Install_Time, Attributed_Touch_Time, Country_Code, Fraud_Reason, Rejected_Reason_Value, Detection_Date FROM fraud_inapps_ios
), long AS (
    SELECT platform, 'AppsFlyer_ID' AS column_name, AppsFlyer_ID AS token FROM raw
    UNION ALL
    SELECT platform, 'Event_Name' AS column_name, Event_Name AS token FROM raw
    UNION ALL
    SELECT platform, 'Event_Time' AS column_name, Event_Time AS token FROM raw
    UNION ALL
    SELECT platform, 'Install_Time' AS column_name, Install_Time AS token FROM raw
    UNION ALL
    SELECT platform, 'Attributed_Touch_Time' AS column_name, Attributed_Touch_Time AS token FROM raw
    UNION ALL
    SELECT platform, 'Country_Code' AS column_name, Country_Code AS token FROM raw
    UNION ALL
    SELECT platform, 'Fraud_Reason' AS column_name, Fraud_Reason AS token FROM raw
    UNION ALL
    SELECT platform, 'Rejected_Reason_Value' AS column_name, Rejected_Reason_Value AS token FROM raw
    UNION ALL
    SELECT platform, 'Detection_Date' AS column_name, Detection_Date AS token FROM raw
)
SELECT platform, column_name, token, CAST(count(*) AS BIGINT) AS lines
FROM long
WHERE token IS NULL OR token IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
GROUP BY ALL
