-- Both exports as one typed flag table.
WITH raw AS (
    SELECT 'Android' AS platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Install_Time, Attributed_Touch_Time, Country_Code, Partner, Media_Source, Fraud_Reason, Rejected_Reason, Rejected_Reason_Value, Detection_Date, Blocked_Reason FROM fraud_inapps_android
    UNION ALL
    SELECT 'iOS' AS platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Install_Time, Attributed_Touch_Time, Country_Code, Partner, Media_Source, Fraud_Reason, Rejected_Reason, Rejected_Reason_Value, Detection_Date, Blocked_Reason FROM fraud_inapps_ios
)
SELECT platform, row_seq,
       CASE WHEN AppsFlyer_ID IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE AppsFlyer_ID END AS AppsFlyer_ID,
       CASE WHEN Event_Name IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Event_Name END AS Event_Name,
       CAST(strptime(CASE WHEN Event_Time IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Event_Time END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Event_Time,
       CAST(strptime(CASE WHEN Install_Time IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Install_Time END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Install_Time,
       CAST(strptime(CASE WHEN Attributed_Touch_Time IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Attributed_Touch_Time END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Attributed_Touch_Time,
       CASE WHEN Country_Code IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Country_Code END AS Country_Code,
       CASE WHEN Partner IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Partner END AS Partner,
       CASE WHEN Media_Source IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Media_Source END AS Media_Source,
       CASE WHEN Fraud_Reason IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Fraud_Reason END AS Fraud_Reason,
       CASE WHEN Rejected_Reason IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Rejected_Reason END AS Rejected_Reason,
       CASE WHEN Rejected_Reason_Value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Rejected_Reason_Value END AS Rejected_Reason_Value,
       CASE WHEN Detection_Date IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Detection_Date END AS Detection_Date,
       CASE WHEN Blocked_Reason IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Blocked_Reason END AS Blocked_Reason
FROM raw
